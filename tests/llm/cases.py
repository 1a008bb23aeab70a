"""Small invented texts for the tests of the text operators, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, score string, spans int"


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abdeiklmnorstu") for _ in range(draw.randint(2, 8))) for _ in range(count)]


def rows(texts: dict) -> list[tuple]:
    """Table rows with extra columns whose names clash with those of results."""
    return [(doc_id, text, None if doc_id == 3 else "en", "a", "x", 1) for doc_id, text in texts.items()]


def odd_texts() -> dict:
    """Null, empty, blank, repeated, mixed and very long texts."""
    base = words(1, 60)
    return {
        1: None, 2: "", 3: " \n\t ", 4: " ".join(base), 5: " ".join(base), 6: " ".join([*base[:58], "other"]),
        7: "é ß 日本 😀 naïve", 8: "one", 9: " ".join(words(9, 40_000)), 10: "x" * 300_000, 11: "Again and again. " * 200,
    }
