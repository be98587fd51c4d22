"""Small test corpora. All words, texts and credentials here are synthetic."""

from __future__ import annotations

import random
import re
from itertools import accumulate

DOCS_SCHEMA = "doc_id long, text string"

FUNCTION_WORDS = {
    "en": "the of and to a in is that it was for on with as by".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im".split(),
}
_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or nt ea ti st ing ly".split(),
    "de": "en er ch ei te ie ge st be un sch ung keit lich ä ö ü ß au ver".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    "nul\x00byte and\xa0wide\u3000space \x1f\x85",
    "İstanbul ÉCOLE école ﬁn \U0001f525 слово 日本語のテキスト",
    "\n\nline\r\nline\r\n\nline\r\n  \n",
    "x" * 20_000,
    "again and again " * 3000,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "id row salt bucket count content digest group member node order values gaps scores words a.b"
).split()


def _build_vocabulary(lang: str) -> list[str]:
    rng = random.Random(lang)
    synthetic = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(3000)
    )
    return list(dict.fromkeys([*FUNCTION_WORDS[lang], *synthetic]))


_VOCABULARIES = {lang: _build_vocabulary(lang) for lang in FUNCTION_WORDS}
_CUMULATIVE_WEIGHTS = list(accumulate(1 / (rank + 3) for rank in range(4000)))


def words(count: int, seed: object, lang: str = "en") -> list[str]:
    """Sample words from a Zipf-like distribution to mimic natural language."""
    vocabulary = _VOCABULARIES[lang]
    cum_weights = _CUMULATIVE_WEIGHTS[: len(vocabulary)]
    return random.Random(str(seed)).choices(
        vocabulary, cum_weights=cum_weights, k=count
    )


def prose(count: int, seed: object, lang: str = "en") -> str:
    """Generate text with twelve words per sentence and three sentences per line."""
    tokens = words(count, seed, lang)
    sentences = [
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, count, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def junk(count: int, seed: int) -> str:
    """Generate low-quality text: symbol noise, all caps, a menu or numbers, chosen by seed % 4."""
    tokens = words(count, seed)
    noisy_tokens = [
        [word + "#$%&*"[i % 5] * 3 for i, word in enumerate(tokens)],
        [word.upper() + "!!" for word in tokens],
        [f"{word} |" for word in tokens if len(word) > 4],
        [str(7919 * (i + seed) % 100_003) for i in range(count)],
    ][seed % 4]
    return "\n".join(
        " ".join(noisy_tokens[i : i + 30]) for i in range(0, len(noisy_tokens), 30)
    )


def make_templated_page(seed: object) -> str:
    """Generate a page from a fixed 200-word template with ten fields of four possible values."""
    rng = random.Random(str(seed))
    template = words(200, "template")
    template[10::20] = [f"field{i}value{rng.randrange(4)}" for i in range(10)]
    return " ".join(template)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def sort_rows(rows: list) -> list[tuple]:
    """Convert rows to tuples and sort them in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
