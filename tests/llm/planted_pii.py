"""Synthetic test sentences, each containing one labeled PII span or a hard negative.

None of the names appear in a gazetteer, and odd and even seeds sample disjoint sets of names.
The last template for each PII type has no context cue.
"""

import random

from tests.llm.corpora import random_text

_GIVEN_NAMES = "Olga Tariq Ingrid Kwame Priya Hiro Zainab Mateus Freya Dmitri Amara Lorenzo".split()
_FAMILY_NAMES = "Petrova Kowalski Okafor Sato Larsson Popescu Haddad Mensah Rossetti Shevchenko".split()
_TEMPLATES = {
    "name": [
        "Patient {} is well",
        "then {} said no",
        "Dear {}, thanks",
        "my name is {}",
        "saw {} go",
    ],
    "phone": [
        "reach me on {}",
        "call {} now",
        "tel: {}",
        "her mobile is {}",
        "try {} instead",
    ],
    "birth_date": [
        "born on {}",
        "DOB: {}",
        "date of birth {}",
        "birthday is {}",
        "since {} alive",
    ],
    "address": [
        "lives at {} now",
        "ship to {} please",
        "address: {},",
        "deliver {}.",
        "near {} it",
    ],
    "secret": [
        'token = "{}"',
        "api key {} leaked",
        "Bearer {}",
        'x: "{}"',
        "use {} here",
    ],
}
_HARD_NEGATIVES = [
    *(
        "a Brown Bear slept",
        "his Martin Guitar broke",
        "the Golden Gate closed",
        "in New York",
    ),
    *(
        "published {birth_date}",
        "due by {birth_date}",
        "order {phone} shipped",
        "commit {secret}",
    ),
    *("only 12 Angry Men", "about 250 000 000 people"),
]


def _generate_values(rng: random.Random, parity: int) -> dict[str, str]:
    day = rng.randint(1, 28)
    year = rng.randint(1940, 2005)
    number = rng.randint(100, 199)
    return {
        "name": f"{rng.choice(_GIVEN_NAMES[parity::2])} {rng.choice(_FAMILY_NAMES[parity::2])}",
        "phone": rng.choice(
            [f"07700 900{number}", f"(202) 555-0{number}", f"020 7946 0{number}"]
        ),
        "birth_date": rng.choice(
            [f"March {day}, {year}", f"{day} Oct {year}", f"{day}.3.{year}"]
        ),
        "address": f"{number} {rng.choice(['Elm', 'Old Mill'])} {rng.choice(['Road', 'Lane'])}",
        "secret": rng.randbytes(16).hex(),
    }


def generate_pii_texts(
    seed: int, count: int = 1_500
) -> list[tuple[int, str, tuple | None]]:
    """Return (doc_id, text, span) rows, where span is (PII type, start, end) or None."""
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        prefix = random_text(seed * count + doc_id, 8).lower() + " "
        values = _generate_values(rng, seed % 2)
        if doc_id % 2:
            rows.append(
                (doc_id, prefix + rng.choice(_HARD_NEGATIVES).format(**values), None)
            )
            continue
        pii_type = rng.choice(list(_TEMPLATES))
        template = prefix + rng.choice(_TEMPLATES[pii_type])
        start = template.index("{}")
        rows.append(
            (
                doc_id,
                template.format(values[pii_type]),
                (pii_type, start, start + len(values[pii_type])),
            )
        )
    return rows
