"""Synthetic test texts and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random

DOCS_SCHEMA = "doc_id long, text string"
# Three synthetic languages, each defined by a small set of syllables.
SYLLABLES = {
    "ka": "ka ki ku ta ti to na ni mo ra".split(),
    "sch": "sch ber ung ach ein pf keit ver lich ö".split(),
    "жу": "жу ра ви ло ще ды мя го цу нь".split(),
}


def generate_text(seed: int, num_words: int, language: str = "ka") -> str:
    """Generate deterministic lowercase text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: list[int], prefix: str = "changed") -> str:
    """Replace the word at each given position with ``prefix`` followed by that position."""
    return " ".join(
        f"{prefix}{pos}" if pos in positions else word
        for pos, word in enumerate(text.split(" "))
    )


LONG_TEXT = generate_text(999, 60_000)
# Null and empty texts, a text with no words, a very long text, a duplicate row and null IDs.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n?! "),
    (904, LONG_TEXT),
    (905, generate_text(905, 40)),
    (905, generate_text(905, 40)),
    (None, generate_text(906, 40)),
    (None, generate_text(907, 40)),
]
