"""Generate labelled training examples from an unlabelled corpus.

Corpus excerpts are labelled with the regex patterns. Synthetic values are then inserted: PII in
formats the patterns don't cover, and hard negatives that resemble PII but stay unlabelled.
"""

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from swelter.llm.pii.patterns import Span, find_pattern_spans

Example = tuple[str, Sequence[Span]]

# Templates for synthetic values. Capitals are placeholders expanded by ``_generate_value``.
PII_FORMATS = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.DD@WD.W.T",
        "W_WD@W-W.T",
        "W[at]W[dot]T",
        "W.W(at)W.T",
    ),
    "ip": ("O.O.O.O", "O.O.O.O", "Q:Q:Q:Q:Q:Q:Q:Q", "Q:Q::Q:Q"),
    "card": ("D" * 16, "D" * 15, "DDDD DDDD DDDD DDDD", "DDDD-DDDD-DDDD-DDDD"),
    "phone": (
        *("+D (DDD) DDD-DDDD", "+DD DD DDDD DDDD", "+DDDDDDDDDDD"),
        *("(DDD) DDD-DDDD", "DDD-DDD-DDDD"),
    ),
    "secret": ("Q" * 8, "Q" * 10, "K"),
}
HARD_NEGATIVE_FORMATS = (
    *(
        "O",
        "DDDD",
        "DDDDDD",
        "D.D",
        "D.D.",
        "vD.DD.D",
        "O%",
        "$O.DD",
        "D,DDD,DDD",
        "O O",
        "+O",
    ),
    *(
        "DDDD-DD-DD",
        "DD.DD.DDDD",
        "DD/DD/DDDD",
        "DDDD-DDDD",
        "DD:DD:DD",
        "(DDDD)",
        "O-O",
        "[O]",
    ),
    *(
        "W.T",
        "https://W.W.T/W/O",
        "@W",
        "W_W(W)",
        "W = O",
        "WD",
        "WWWW",
        "W-W",
        "U U",
        "UUUU",
    ),
    *(
        "P",
        "WPPP",
        "P P P",
        "WR",
        "R",
        "W.W",
        "W.W.W",
        "W.W(W).W",
        "DDDD-DD-DD W DDDD-DD-DD",
    ),
)
CONTEXT_TEMPLATES = (
    *["{}"] * 6,
    "{}.",
    "{},",
    '"{}"',
    "({})",
    "<{}>",
    'W = "{}"',
    "W: {}",
    "{}R",
)


def generate_synthetic_examples(
    excerpts: Sequence[str], count: int, seed: int
) -> Iterator[Example]:
    """Yield the pattern-labelled excerpts, then ``count`` texts containing synthetic values."""
    rng = Random(seed)
    clean_excerpts = []
    for excerpt in excerpts:
        spans = find_pattern_spans(excerpt, checksum=False)
        trigger_positions = [match.start() for match in re.finditer("[0-9@]", excerpt)]
        if not trigger_positions:
            clean_excerpts.append(excerpt)
        # A digit outside all spans may be PII the patterns missed, which would add label noise.
        elif all(
            any(span.start <= pos < span.end for span in spans)
            for pos in trigger_positions
        ):
            yield excerpt, spans

    def sample_context() -> str:
        if rng.random() < 0.1:
            return ""
        if clean_excerpts and rng.random() < 0.7:
            return rng.choice(clean_excerpts)
        return _generate_value(
            " ".join(rng.choices(("W", "W", "W", "W,", "W.", "U"), k=12)), rng
        )

    kinds = [*PII_FORMATS, *[None] * 3]
    for _ in range(count):
        text, spans, kind = (
            sample_context()[-rng.choice((5, 20, 200)) :],
            [],
            rng.choice(kinds),
        )
        # Sometimes insert consecutive values so the tagger learns the boundaries between them.
        for _ in range(rng.choice((1, 1, 2, 3))):
            value = _generate_value(
                rng.choice(PII_FORMATS.get(kind, HARD_NEGATIVE_FORMATS)), rng
            )
            value = value.upper() if rng.random() < 0.1 else value
            prefix, suffix = (
                _generate_value(part, rng)
                for part in rng.choice(CONTEXT_TEMPLATES).split("{}")
            )
            text = (text + rng.choice("   \n")).lstrip() + prefix
            spans += [Span(kind, len(text), len(text) + len(value))] if kind else []
            text += value + suffix + _generate_value(rng.choice(("", " W")), rng)
            kind = rng.choice((kind, rng.choice(kinds)))
        yield text + (rng.choice("   \n") + sample_context()).rstrip(), spans


def _generate_value(template: str, rng: Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    generators = {
        "D": lambda: rng.choice(string.digits),
        "O": lambda: str(rng.randrange(256)),
        "Q": lambda: random_string("0123456789abcdef", 4, 4),
        "K": lambda: random_string(string.ascii_letters + 3 * string.digits, 24, 40),
        "W": lambda: random_string(string.ascii_lowercase, 2, 9),
        "U": lambda: random_string(string.ascii_uppercase, 2, 9),
        "T": lambda: rng.choice(("com", "org", "net", "de", "fr", "co.uk")),
        "P": lambda: rng.choice(string.punctuation),
        "R": lambda: rng.choice(string.punctuation) * rng.randint(2, 4),
    }
    return "".join(
        generators[symbol]() if symbol in generators else symbol for symbol in template
    )
