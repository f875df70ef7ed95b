"""Made-up labelled texts that teach the tagger what personal data looks like, and what only resembles it.

Words, surnames, numbers and keys are all drawn at random, so the tagger can learn nothing but forms and cues.
"""

import random
import re
import string
from collections.abc import Iterator

from hemline.llm.pii_graph import WORD_CLASSES
from hemline.llm.pii_patterns import Span

# Template syntax: [kind:...] labels PII, # is a digit, ~ is a few random words, <class> is a word from that word
# class, and {value} is sampled once per text. The sentences of a template group are shuffled into a single text.
PII_TEMPLATES = (
    ("<Title>. [name:{Last}] ~", "[name:{Last}] ~", "~ [name:{Last}] ~"),
    ("~ <Title> [name:{Last}] ~", "[name:{Last}] ~", "[name:{LAST}] ~"),
    ("~ <Title>. [name:{Rare} {Last}] ~", "[name:{Rare}] ~", "~ [name:{Last}]"),
    ("~ [name:{First} {Last}] ~", "[name:{Last}] ~", "[name:{Last}], ~"),
    ("[name:{First} {Last}] ~", "~ [name:{First}] ~", "~ [name:{First} {Last}]"),
    ("[name:{First} {Last}] ~", "[name:{Last}] ~"),
    ("<greeting> [name:{Rare}], ~", "[name:{Rare}] ~"),
    ("<greeting>,\n[name:{Rare} {Last}]",),
    ("<naming>: [name:{Rare} {Last}]", "[name:{Last}] ~"),
    ("~ <naming> <filler> [name:{Rare} {Last}] ~", "[name:{Rare}] ~"),
    ("~ <naming> [name:{Rare} {Last}] ~",),
    (
        "~ [email:{rare}.{last}@{other}.example] ~",
        "[name:{Rare} {Last}] ~",
        "~ [name:{Last}] ~",
    ),
    ("~ [email:{last}@{other}.example] ~", "[name:{Last}] ~", "~ [name:{Last}] ~"),
    ("~ [phone:+# ({three}) {exchange}-{four}] ~", "~ [phone:{exchange}-{four}] ~"),
    (
        "~ [phone:+## {three} {exchange} {four}] ~",
        "~ [phone:{three} {exchange} {four}] ~",
    ),
    ("<phone>: [phone:###-###-####]",),
    ("~ [phone:(###) ###-####] ~",),
    ("~ <phone> [phone:#### ######] ~",),
    ("~ <phone> <filler> <filler> [phone:###-####] ~",),
    ("<phone>: [phone:{ten}]", "~ [phone:{ten}] ~"),
    ("~ <phone> <filler> [phone:{ten}] ~",),
    ("~ <card> [card:#### #### #### ####] ~",),
    ("<card> <filler>: [card:{sixteen}]", "~ [card:{sixteen}] ~"),
    ('~ <secret> = "[secret:{hex}]" ~', "~ [secret:{hex}] ~"),
    ("<secret>: [secret:{password}]", "~ [secret:{password}] ~"),
    ("~ <secret>=[secret:{key}] ~",),
    ("~ <secret> <filler> [secret:{password}] ~",),
    ("<secret> [secret:{key}]",),
    ("~ [secret:{access}] ~",),
    ("{noise}[secret:{access}]{mark}{noise}",),
)
NON_PII_TEMPLATES = (
    ("{Other} ~", "{Other} ~", "~ {other} ~"),
    ("{Place} ~", "{Place}, ~", "{Place}"),
    ("~ {Place} ~", "~ {Place} {Other} ~"),
    ("~ {Place} {Other} <Thing>, <citation> #.#",),
    ("<greeting> <Thing>, ~", "~ <naming> <Thing> ~"),
    ("~ <filler> {Place} ~", "~ <filler>", "~ <filler> #### ~"),
    ("~ <naming>", "~ <secret>", "~ <greeting>", "~ <phone>", "~ <card>"),
    ("~ <citation> {digest} ~", "~ {digest} ~"),
    ("~ <citation> ########## ~", "<citation>: ###-###", "<citation> <filler> ##-####"),
    ("~ ####-##-## ~", "~ ####-#### ~", "~ ##:## ~", "~ ##.##.#### ~"),
    ("~ ### ~", "~ #,###,### ~", "~ ### ### ~", "~ (####) ~", "~ #.## ~"),
    ("~ {three} ~", "~ {four} ~"),
    ("~ ################ ~", "~ ########## ~", "~ #### #### #### ~"),
    ("~ [email:{other}.##@mail#.{place}.example] ~", "{Other} ~", "~ {other} ~"),
    ("~ [ip:{three}.##.#.1##] ~", "~ {three} ~"),
    ("{Other} {Other} {Other} {Other} {Other}", "{Place}. {Place}. {Place}"),
    ("~ <naming> {Other} ~", "~ {other} ~", "{Other} ~"),
    ("<grammar> {Place} {Other} ~", "~ <grammar> {Place} ~", "<grammar> ~"),
    ("<grammar> ~", "~ <naming> <Grammar> ~", "~ <Grammar> {Place} ~"),
    ("{Place} {Other}", "{Place} {Other}", "{Place} {Other}", "~ {Place} {Other} ~"),
    ("{noise}",),
    ("{NOISE}",),
)
SEPARATORS = (
    " ",
    " ",
    " ",
    ", ",
    ". ",
    "\n",
    ".\n",
    "!! ",
    " | ",
    "### ",
    ".*** ",
    ": ",
    "-",
    "/",
    " (",
    ") ",
    " = ",
)


def _generate_word(rng: random.Random) -> str:
    return "".join(
        rng.choice("bdfgklmnprstvz") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    )


def _values(rng: random.Random) -> dict[str, str]:
    def generate_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    def generate_token() -> str:
        word = _generate_word(rng)[: rng.randint(1, 8)]
        number = generate_string(string.digits, rng.choice([1, 2, 3, 4, 6, 10, 16]))
        return rng.choice(
            [word, word, word.title(), word.title(), word.upper(), number]
        )

    alphanumeric = string.ascii_letters + string.digits
    values = {name: _generate_word(rng) for name in ("last", "rare", "other", "place")}
    values |= {name.title(): word.title() for name, word in values.items()}
    values |= {
        name: generate_string(string.digits, length)
        for name, length in (("exchange", 3), ("four", 4), ("ten", 10))
    }
    noise = "".join(generate_token() + rng.choice(SEPARATORS) for _ in range(8))
    return values | {
        "First": rng.choice(WORD_CLASSES["given name"].split()).title(),
        "LAST": values["last"].upper(),
        "three": str(rng.randint(100, 255)),
        "sixteen": generate_string(string.digits, 16),
        "hex": generate_string("0123456789abcdef", rng.choice([16, 32, 40])),
        "digest": generate_string("0123456789abcdef", rng.choice([7, 12, 40])),
        "password": generate_string(alphanumeric, rng.randint(5, 14))
        + generate_string(string.digits, 1),
        "key": generate_string(alphanumeric, 32) + generate_string(string.digits, 1),
        "access": "AKIA" + generate_string(string.ascii_uppercase + string.digits, 16),
        "mark": rng.choice(SEPARATORS),
        "noise": noise,
        "NOISE": noise.upper(),
    }


def _fill_template(template: str, values: dict[str, str], rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        placeholder = match[0]
        if placeholder == "#":
            return rng.choice(string.digits)
        if placeholder[0] == "{":
            return values[placeholder[1:-1]]
        if placeholder == "~":
            words = " ".join(_generate_word(rng) for _ in range(rng.randint(1, 4)))
        else:
            words = rng.choice(WORD_CLASSES[placeholder[1:-1].lower()].split())
        return (
            words.capitalize() if not match.start() or placeholder.istitle() else words
        )

    return re.sub(r"[#~]|<[\w ]+>|\{\w+\}", expand_placeholder, template) + rng.choice(
        [". ", ". ", ".\n", "! ", "\n"]
    )


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[bytes, list[Span]]]:
    """Texts with the byte spans of their personal data. The same arguments give the same texts."""
    rng = random.Random(seed)
    for i in range(count):
        first_mention, *repeat_mentions = PII_TEMPLATES[i % len(PII_TEMPLATES)]
        templates = [
            first_mention,
            *(
                mention
                for mention in repeat_mentions
                for _ in range(rng.choice([0, 1, 1, 3]))
            ),
        ]
        templates += [
            template for group in rng.sample(NON_PII_TEMPLATES, 3) for template in group
        ]
        rng.shuffle(templates)
        values = _values(rng)
        text, *parts = re.split(
            rb"\[(\w+):(.*?)\]",
            "".join(
                _fill_template(template, values, rng) for template in templates
            ).encode(),
        )
        spans = []
        for kind, span_text, trailing_text in zip(parts[::3], parts[1::3], parts[2::3]):
            spans.append(Span(kind.decode(), len(text), len(text) + len(span_text)))
            text += span_text + trailing_text
        yield text, spans
