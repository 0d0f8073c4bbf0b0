"""Synthetic labelled examples for training a PII detector on corpora that have no labels.

Generated entities and hard negatives are embedded in context sampled from the corpus itself.
All entities are synthetic and do not describe real people.
"""

import random
import string
from collections.abc import Sequence

from evenkeel.llm.segments import Span

# Common given names from several parts of the world.
GIVEN_NAMES = """
    Ahmed Aisha Alice Amit Ana Anna Antonio Camille Carlos Carmen Claire Daniel David Elena Emily
    Emma Fatima Hans Hiroshi Ivan James Jean John José Julia Jürgen Kwame Laura Linda Louis Lucía
    Lukas Maria Marie Mary Michael Mohammed Olga Paul Peter Pierre Priya Rahul Robert Sarah Sophie
    Susan Thomas William Yuki
""".split()
# Cue phrases that may precede an entity, by entity kind.
CONTEXT_CUES = {
    "email": ["email:", "write to", "contact"],
    "ip": ["from", "host", "IP:"],
    "card": ["card", "card number:", "Visa"],
    "phone": ["call", "tel.", "phone:", "fax"],
    "national_id": ["SSN", "SSN:", "social security number"],
    "secret": [
        'token = "',
        'api_key = "',
        "secret: ",
        "password=",
        "Bearer ",
        'key: "',
    ],
    "birth_date": [
        "born",
        "born on",
        "date of birth:",
        "DOB",
        "geboren am",
        "née le",
        "nacido el",
    ],
    "address": ["at", "address:", "lives at"],
    "name": [
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Prof.",
        "Herr",
        "Frau",
        "Mme",
        "Sra.",
        "my name is",
    ],
}
# Templates for entities and hard negatives. Placeholders: # is any digit, N is a digit from 1 to 9,
# W is a capitalized word and w is a lowercase word.
PII_FORMATS = {
    "card": [
        "#" * 16,
        "#" * 16,
        "#" * 15,
        "#### #### #### ####",
        "####-####-####-####",
    ],
    "phone": [
        "+N (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+N# ### #######",
        "+N# # ## ## ## ##",
        "+N##########",
        "0# ## ## ## ##",
    ],
    "national_id": ["###-##-####"],
    "birth_date": [
        "19##-0N-1#",
        "1#/0N/19##",
        "2#.0N.19##",
        "N May 19##",
        "March 1#, 19##",
    ],
    "address": [
        "N# W Street",
        "N## W Avenue",
        "N W Road",
        "N### W W Drive",
        "N# W Lane",
    ],
}
HARD_NEGATIVES = [
    *[
        "N",
        "N#",
        "N##",
        "19##",
        "20##",
        "N####",
        "N#####",
        "N.#",
        "N.#.#",
        "N.##",
        "N,###,###",
    ],
    *[
        "version N",
        "version N.#",
        "W N.#",
        "W-W N.#",
        "W W, W N.#",
        "$N#.##",
        "N#%",
        "1#:3#",
    ],
    *[
        "19##-20##",
        "pages N#-N##",
        "ISBN 978-#-##-######-#",
        "N N# N N##",
        "wN",
        "w_wN",
    ],
    *[
        "W W",
        "W W W",
        "the W W",
        "W W W W",
        "@w",
        "w.w",
        "on N May 20##",
        "N# W",
        "N#th",
    ],
    *PII_FORMATS["birth_date"],
    # Sentence starts and partial cue phrases.
    *[
        "w. W",
        "w. W.",
        "W. W",
        "w. W W",
        "w is w w",
        "w is w",
        "is W",
        "w is w w w",
        "the name w",
    ],
    # Headings and rows of small numbers.
    *(" ".join([form] * count) for form in ("W", "N#") for count in (5, 8, 14)),
]
_FALLBACK_WORDS = "the of and to in that was for with as on by this from".split()
_TRAILING_PUNCTUATION = [
    "",
    "",
    "",
    "",
    ".",
    ",",
    ")",
    "!",
    "!!",
    ";",
    "...",
    "***",
    " |",
]


class _ExampleGenerator:
    def __init__(self, words: Sequence[str], seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.words = list(words) or _FALLBACK_WORDS
        self.plain = [
            word.lower() for word in self.words if word.isalpha()
        ] or _FALLBACK_WORDS

    def fill(self, template: str) -> str:
        generators = {
            "#": lambda: self.pick(string.digits),
            "N": lambda: self.pick(string.digits[1:]),
            "W": lambda: self.pick(self.plain).title(),
            "w": lambda: self.pick(self.plain),
        }
        return "".join(
            generators[char]() if char in generators else char for char in template
        )

    def entity(self, kind: str) -> str:
        if kind == "email":
            local_part = self.pick(["w", "w.w", "w.N#", "wN#", "w_w"])
            host = self.pick(["w", "w.w", "wN.w"])
            return self.fill(f"{local_part}@{host}.") + self.pick(
                "com org net de fr es".split()
            )
        if kind == "ip":
            return ".".join(str(self.random.randrange(256)) for _ in range(4))
        if kind == "secret":
            alphabet = self.pick(
                [string.hexdigits[:16], string.ascii_letters + 3 * string.digits]
            )
            return "".join(
                self.random.choices(alphabet, k=self.pick([20, 24, 32, 40, 64]))
            )
        if kind == "name":
            return f"{self.pick(GIVEN_NAMES)} {self.fill('W')}"
        return self.fill(self.pick(PII_FORMATS[kind]))

    def context(self, max_words: int = 4) -> str:
        start = self.random.randrange(len(self.words))
        text = " ".join(self.words[start : start + self.random.randint(0, max_words)])
        return text.upper() if self.random.random() < 0.05 else text

    def example(self) -> tuple[str, list[Span]]:
        if self.random.random() < 0.15:
            return self.context(16), []
        kind = (
            self.pick([*CONTEXT_CUES, "name"]) if self.random.random() < 0.6 else None
        )
        cue = ""
        value = self.entity(kind) if kind else self.fill(self.pick(HARD_NEGATIVES))
        # Dates, random strings and uncommon names only count as PII when preceded by a cue.
        if kind in ("secret", "birth_date") or kind and self.random.random() < 0.4:
            cue = self.pick(CONTEXT_CUES[kind]) + ("" if kind == "secret" else " ")
            if kind == "name":
                value = self.pick([value, self.fill("W W"), self.fill("W")])
                value = (
                    value.lower()
                    if cue.islower() and self.random.random() < 0.3
                    else value
                )
        prefix = f"{self.context()} {cue}".lstrip()
        suffix = '"' * cue.endswith('"') + self.pick(_TRAILING_PUNCTUATION)
        spans = [(len(prefix), len(prefix) + len(value), kind)] if kind else []
        return f"{prefix}{value}{suffix} {self.context()}", spans


def generate_synthetic_examples(
    words: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``(text, spans)`` examples. ``words`` must be running text that contains no PII."""
    generator = _ExampleGenerator(words, seed)
    return [generator.example() for _ in range(count)]
