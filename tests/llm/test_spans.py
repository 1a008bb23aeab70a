"""Secrets and personal data against plain searches.  All credentials and identifiers are made up for the tests."""

import base64
import random
import re

from lapsewise.llm.personal_data import personal_data, redacted
from lapsewise.llm.secrets import secrets
from tests.llm.cases import SCHEMA, odd_texts, rows

ASSIGNED = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
PIECES = ["token", "=", "api_key", " ", '"', ":", "abc", "AKIA", "0123456789abcdef", "Z9Z9Z9Z9", "é", "😀", "\n", "Secret", "pass", "word",
          "a", "b.c", "@", "@x", "._", "+1", "-", "(555)", "4111111111111111", "12", "255", "300", ".", "1.2.3.4", "%"]


def mixed_texts():
    draw = random.Random(5)
    return odd_texts() | {100 + i: "".join(draw.choice(PIECES) for _ in range(60)) for i in range(400)}


def digits(value):
    return re.sub("[^0-9]", "", value)


def luhn(value):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits(value)))]
    return 13 <= len(doubled) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_known_secrets_equal_a_plain_search(spark):
    texts = mixed_texts()
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind != "random"]
             for r in secrets(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    for doc_id, text in texts.items():
        text = text or ""
        expected = [(m.start(), 0, m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
        expected += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert found[doc_id] == [(k, s, e) for s, _, e, k in sorted(expected)]


def test_random_tokens_are_told_from_structured_ones(spark):
    draw = random.Random(6)
    texts = {i: f"see {base64.b64encode(draw.randbytes(30)).decode()} now" for i in range(100)}
    texts |= {1000 + i: f"see path/ToThe/Module2/ReadMe/AboutThis/Version{i} now" for i in range(100)}
    found = {r.doc_id for r in secrets(spark.createDataFrame(rows(texts), SCHEMA)).collect() if r.spans}
    assert len([i for i in found if i < 1000]) >= 90 and not [i for i in found if i >= 1000]


def test_keys_of_any_alphabet_are_found_and_identifiers_are_not(spark):
    draw = random.Random(8)
    lower, letters = "abcdefghijklmnopqrstuvwxyz", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    texts = {100 * k + i: "see " + "".join(draw.choice(alphabet) for _ in range(40)) + " now"
             for k, alphabet in enumerate((lower + "0123456789", letters, lower, lower.upper() + "0123456789")) for i in range(50)}
    names = ["Get", "User", "Profile", "Http", "Stream", "Service", "Factory", "Request", "Handler", "Account", "Session", "Update"]
    texts |= {1000 + i: f"see {''.join(draw.sample(names, 5))}{i % 10} now" for i in range(200)}
    texts |= {2000 + i: f"see {''.join(draw.sample(names, 5)).lower()} now" for i in range(200)}
    found = {r.doc_id for r in secrets(spark.createDataFrame(rows(texts), SCHEMA)).collect() if r.spans}
    assert all(len([i for i in found if 100 * k <= i < 100 * k + 50]) >= 45 for k in range(4))
    assert len([i for i in found if i >= 1000]) <= 0.05 * len(found)


def test_known_personal_data_equals_a_plain_search(spark):
    forms = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    ]
    texts = mixed_texts()
    for r in personal_data(spark.createDataFrame(rows(texts), SCHEMA)).collect():
        expected = [(k, m.start(), m.end()) for k, form, check in forms if k != "email" or "@" in (texts[r.doc_id] or "")
                    for m in re.finditer(form, texts[r.doc_id] or "") if check(m[0])]
        assert [(s.kind, s.start, s.end) for s in r.personal_spans if s.kind != "context"] == expected


def test_context_finds_identifiers_of_unknown_form(spark):
    texts = {i: f"write to the passport {'jo%d@example.org' % i if i % 2 else 'X%06d' % i}, room {1000000 + i}" for i in range(60)}
    found = personal_data(spark.createDataFrame(rows(texts), SCHEMA))
    kinds = {r.doc_id: [s.kind for s in r.personal_spans] for r in found.collect()}
    assert all(kinds[i] == (["email"] if i % 2 else ["context"]) for i in texts)
    assert found.columns == [*(c.split()[0] for c in SCHEMA.split(", ")), "personal_spans"]
    masked = {r.doc_id: r.text for r in redacted(found).collect()}
    assert masked[1] == "write to the passport <email>, room 1000001" and masked[2] == "write to the passport <context>, room 1000002"
    assert personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_context_is_the_words_before_and_never_their_lack(spark):
    # Addresses and numbers are made up: some texts begin with them, the others name them.
    texts = {i: f"jo{i}@example.org" if i % 2 else f"X{i:06d}" for i in range(40)}
    texts |= {100 + i: f"Room 1000001 passport holder {'jo%d@example.org' % i if i % 4 else 'Y%06d' % i}" for i in range(40)}
    texts |= {200 + i: f"passport holder Z{i:06d} W{i:06d}" for i in range(5)}
    found = {r.doc_id: [(s.kind, s.start) for s in r.personal_spans] for r in personal_data(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    assert all(found[i] == ([("email", 0)] if i % 2 else []) for i in range(40))
    assert all(found[100 + i] == [("email" if i % 4 else "context", 29)] for i in range(40))
    assert all(found[200 + i] == [("context", 16)] for i in range(5))


def test_discovered_identifiers_lead_to_others(spark):
    """Made-up member numbers: the first pattern is known from addresses, the second only from what the first found."""
    texts = {i: f"please write to {'jo%d@example.org' % i if i < 40 else 'M%06d' % i} soon" for i in range(60)}
    texts |= {100 + i: f"our member named M{i if i < 60 else 1000 + i:06d} left" for i in range(40, 65)}
    texts |= {200 + i: f"for the pump Q{i:06d} fits" for i in range(30)}
    found = {r.doc_id: [s.kind for s in r.personal_spans] for r in personal_data(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    assert all(found[i] == (["email"] if i < 40 else ["context"]) for i in range(60))
    assert all(found[100 + i] == ["context"] for i in range(40, 65))
    assert not any(found[200 + i] for i in range(30))


def test_texts_full_of_numbers_cost_in_proportion(spark):
    import time
    spent = []
    for count in (5_000, 50_000):
        table = spark.createDataFrame(rows({1: " ".join(f"no {1000000 + i}" for i in range(count))}), SCHEMA)
        start = time.time()
        assert len(personal_data(table).collect()) == 1
        spent.append(time.time() - start)
    assert spent[1] < 10 * spent[0] + 5
