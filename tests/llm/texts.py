"""Made-up documents for the tests of the text operators, odd rows included."""

import random

SCHEMA = "doc_id bigint, text string, digest string, n int"


def words(seed: int, n: int) -> str:
    """Invented prose, the same for the same seed."""
    pick = random.Random(seed)
    parts = ["the", "on", "re", "ta", "mi", "lo", "ver", "and", "sen", "ku"]
    return " ".join("".join(pick.choices(parts, k=pick.randint(1, 4))) for _ in range(n))


def odd_rows() -> list[tuple]:
    """NULL and empty texts, a NULL id, repeated rows, a very long text, and columns whose names clash."""
    return [
        (1, None, "x", 1),
        (2, "", None, 2),
        (None, words(1, 40), "y", None),
        (3, words(2, 60), "z", 3),
        (3, words(2, 60), "z", 3),
        (4, words(3, 120_000), None, 4),
        (5, "word", "a", 5),
        (6, " \n\t ", "a", 5),
        (7, "naïve Ünïcode 漢字 \U0001f600 " + words(4, 30), "b", 6),
    ]
