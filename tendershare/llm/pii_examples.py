"""Generate labeled PII training examples by inserting synthetic PII and hard negatives into corpus excerpts."""

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    greatest,
    length,
    lit,
    pmod,
    sort_array,
    substring,
    xxhash64,
)

from tendershare.llm import corpus
from tendershare.llm.pii_patterns import extract_digits, find_patterns, luhn_sum

# Maps each PII kind to its pipe-separated prefixes and value templates. The None key holds hard negatives (non-PII).
# Placeholders: # digit, ? number up to 255, ^ hex digit, ! uppercase letter, & uppercase letter or digit,
# ~ word, * capitalized word, < uppercase word, > given name.
_FORMATS = {
    "email": (
        "|||mail|e-mail:|contact|write to",
        "~@~.com|~.~@~.org|~.##@~#.~.com|~_~@~.co.uk|~ [at] ~ [dot] com|~(at)~.org|~.~ [at] ~.net|~ @ ~.com"
        "|~ at ~ dot com|~ at ~ dot org|~ dot ~ at ~ dot com|~ AT ~ DOT net|~ at ~ dot ~ dot edu",
    ),
    "ip": (
        "||from|host|IP",
        "?.?.?.?|?.?.?.?|2001:db8::^^^^:^^^|fe80::^^^^:^^^^:^^^^|^^^^:^^^:^^^^:^^:^^^^:^^^:^^^^:^^^^",
    ),
    "card": (
        "||card|card number|Visa",
        "4###############|5### #### #### ####|4###-####-####-####|4###.####.####.####",
    ),
    "phone": (
        "||call|tel.|phone:|fax",
        "+# (###) ###-####|+## ## #####-####|(###) ###-####|###-###-####|###.###.####|(##) #####-####|0# ## ## ## ##",
    ),
    "name": (
        "Mr.|Mrs.|Ms.|Dr.|Prof.|Sr.|Sra.|Herr|Frau|Mme|Dear|my name is|Name:"
        "|signed by|written by|sent by|thanks to|spoke with|Regards,|Sincerely,",
        "*|* *|* *|> *|* * *|* *-*|<|< <",
    ),
    "address": (
        "||at|lives at|address:",
        "? * Street|#### * Avenue|? * * Road|### * Lane|Rua *, ?|Calle * ?|? rue *|* Straße ?",
    ),
    "national_id": ("||SSN|CPF|id", "###-##-####|###.###.###-##"),
    "bank_account": (
        "||IBAN|account",
        "DE## #### #### #### #### ##|ES## #### #### #### #### ####|DE####################|FR#########################",
    ),
    "birth_date": (
        "born|born on|DOB:|date of birth:|birthday",
        "19##-0#-1#|1#/0#/19##|2#.0#.19##|1# March 19##",
    ),
    None: (
        "|||||version|Version|on|in|at|page|order|since|about|ISBN|License|Copyright (c)|token =|id",
        "#|##|###|19##|20##|#.#|#.#.|#.|#.##.#|$##.##|#,###|#,###,###|##%|1#:3#|0#:2#:4#|20##-0#-1#|1#/0#/20##|#######"
        '|1# March 20##|19##-20##|978-#-###-#####-#|"^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^"|^^^^^^^^|* *|* #|## * ~|@~|~#'
        "|4###############|################|5### #### #### ####|#.#.####.###"
        "|* * *|* * *, ~ #|!!! * *|!!! * * *|* * * * * * *|!! !!-!! #.#|!!!-###|&&&&&&&&|!!!!&&&&&&&&&&&&&&&&"
        "|#. * * * * * * * * * * * * * * * * * *",
    ),
}
# Without a prefix, only the given name distinguishes a person's name from other capitalized words.
_BARE_NAMES = "> *|> *|> * *|> *-*"
_GIVEN_NAMES = (
    "Maria Ana José João Carlos Juan Pedro Paulo Luis Francisco John James Robert Michael David Mary Sarah Elizabeth "
    "Anna Hans Peter Thomas Jean Marie Pierre Sophie Mohammed Fatima"
).split()
# Hard negatives: prose that resembles names or obfuscated email addresses.
_PROSE_TEMPLATES = "*|* *|* *|* * *|the * *|the * * *|<|< <|~. <|~. *|~. !*|at ~ dot|the dot ~|~ dot ~|~ at ~ ~|at ~ at ~ at ~"
# Hard negatives: sequences of similar values, as in tables and logs.
_LIST_ITEM_TEMPLATES = "?,|#.##|^^|^^^^|^^^^^^^|a?b#|~#|~?|!#|!?!#|?:##|*"
# Fallback vocabulary for templates and contexts when an excerpt has too few words.
_PLAIN_WORDS = "the of and to in is that for with was on as please today thanks we they will have more about".split()
_EXCERPT_CHARACTERS, _CONTEXT_WORDS = 400, 5


def make_examples(
    docs: DataFrame, n_excerpts: int = 500, n_examples: int = 4000
) -> DataFrame:
    """Generate ``n_examples`` short examples (``text``, ``spans``) from excerpts of up to ``n_excerpts`` documents.

    Regex PII matches in the excerpts are also labeled. The output is deterministic for a given corpus.
    """
    doc_hash = xxhash64("doc_id", "text")
    start = 1 + pmod(
        doc_hash, greatest(length("text") - _EXCERPT_CHARACTERS, lit(1))
    ).cast("int")
    sampled = corpus.bounded_sample(
        docs.select("doc_id", "text"), n_excerpts, "doc_id", "text"
    ).filter("text IS NOT NULL")
    excerpts = sampled.select(
        substring("text", start, _EXCERPT_CHARACTERS).cast("binary").alias("text")
    )

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        (batch,) = batches
        contexts = [
            text.decode(errors="replace").split()[1:-1]
            for text in batch["texts"][0].as_py()
        ]
        contexts = [words for words in contexts if len(words) >= 2 * _CONTEXT_WORDS]
        rng = random.Random(0)
        texts, spans = zip(
            *(_generate_example(rng, contexts) for _ in range(n_examples))
        )
        yield {"text": texts, "spans": spans}

    aggregated = excerpts.agg(sort_array(collect_list("text")).alias("texts"))
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    return corpus.map_batches(aggregated, generate_batches, schema)


def _generate_example(
    rng: random.Random, contexts: list[list[str]]
) -> tuple[str, list[tuple[str, int, int]]]:
    words = (
        rng.choice(contexts)
        if contexts and rng.random() < 0.7
        else rng.sample(_PLAIN_WORDS, 12)
    )
    pos = rng.randint(_CONTEXT_WORDS, len(words) - _CONTEXT_WORDS)
    kind = rng.choice([*_FORMATS, "email", "name", "name", *[None] * 11])
    prefix, template = (rng.choice(options.split("|")) for options in _FORMATS[kind])
    if kind is None and rng.random() < 0.3:
        template = " ".join(
            [rng.choice(_LIST_ITEM_TEMPLATES.split("|"))] * rng.randint(3, 18)
        )
    if kind is None and rng.random() < 0.35:
        prefix, template = "", rng.choice(_PROSE_TEMPLATES.split("|"))
    if kind == "name" and rng.random() < 0.4:
        prefix, template = "", rng.choice(_BARE_NAMES.split("|"))
    value = _fill_template(
        rng, template, [word.lower() for word in words if word.isalpha()] + _PLAIN_WORDS
    )
    if len(extract_digits(value)) == 16 and value[-1].isdigit():
        checksum_offset = 0 if kind == "card" else rng.randint(1, 9)
        value = value[:-1] + str(
            (checksum_offset - luhn_sum(extract_digits(value[:-1]) + "0")) % 10
        )

    before = "".join(
        f"{word} "
        for word in [*words[pos - rng.randint(0, _CONTEXT_WORDS) : pos], prefix]
        if word
    )
    after = (
        rng.choice(["", "", "", ".", ","])
        + " "
        + " ".join(words[pos : pos + rng.randint(0, _CONTEXT_WORDS)])
    )
    end = len(before) + len(value)
    spans = find_patterns(before) + [(kind, len(before), end)] * bool(kind)
    spans += [
        (kind, end + start, end + stop) for kind, start, stop in find_patterns(after)
    ]
    return before + value + after, spans


def _fill_template(rng: random.Random, template: str, words: list[str]) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "?": lambda: str(rng.randint(1, rng.choice((9, 99, 255)))),
        "^": lambda: rng.choice("0123456789abcdef"),
        "!": lambda: rng.choice(string.ascii_uppercase),
        "&": lambda: rng.choice(string.ascii_uppercase + string.digits),
        "~": lambda: rng.choice(words),
        "*": lambda: rng.choice(words).capitalize(),
        "<": lambda: rng.choice(words).upper(),
        ">": lambda: rng.choice(_GIVEN_NAMES),
    }
    return "".join(
        generators[symbol]() if symbol in generators else symbol for symbol in template
    )
