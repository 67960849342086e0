"""Generate synthetic test prose from nonsense words mixed with English function words."""

from random import Random

FUNCTION_WORDS = "the of and to a in is that it for".split()
SYLLABLES = "ba ke di lo mu na pe ri so tu va zi".split()


def generate_words(rng: Random, count: int) -> list[str]:
    """Generate random words, about a third of which are function words."""
    return [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def generate_paragraph(rng: Random, num_sentences: int = 5) -> str:
    """Generate a paragraph with 8 to 16 words per sentence."""
    return " ".join(
        " ".join(generate_words(rng, rng.randint(8, 16))).capitalize() + "."
        for _ in range(num_sentences)
    )
