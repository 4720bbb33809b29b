"""Synthetic annotated sentences for training the PII classifier when no hand-labelled data is available.

All names and numbers are randomly generated. The examples mix PII in many formats with hard negatives such as dates,
prices and order numbers. Some formats appear in both classes, so only the context can distinguish them.
"""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.pii_candidates import (
    NEGATIVE_CUES,
    CUES,
    UNITS,
    iban_remainder,
    luhn_remainder,
)

# Template placeholders: `#` is any digit, `%` a digit from 2 to 9, `&` a hex digit, `~` a word and `?` a check digit.
_PII_TEMPLATES = {
    "email": (
        "~.~@~.example",
        "~é~@~.com",
        "~ñ.##@~#.example.org",
        "~ [at] ~ [dot] com",
        "~(at)~.de",
        "~ at ~ dot net",
        "~ dot ~ AT ~ DOT org",
        "~## @ ~.com",
        "~{at}~{dot}fr",
    ),
    "ip": (
        "2001:db8:&&&&::&&&:&&&&",
        "2&&&:&&&&:&&:&&&&:&&&&:&&&:&&&&:&&&&",
        "fe80::&&&&",
        "1##[.]%#[.]#[.]1##",
        "%#.1##.#.%#",
    ),
    "card": (
        "4##############?",
        "5### #### #### ###?",
        "4###-####-####-###?",
        "37## ###### ####?",
        "6###.####.####.###?",
        "################",
        "%### #### #### ####",
    ),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "1-%##-%##-####",
        "+1 (###) %##-####",
        "0% ## ## ## ##",
        "0%# #### ####",
        "0%##/#######",
        "(0%#) ######",
        "+%# %## ### ###",
        "+%## ######",
        "%## %## ####",
    ),
    "iban": (
        "DE?? #### #### #### #### ##",
        "GB??TEST##############",
        "ES?? #### #### #### #### ####",
    ),
    "ssn": ("1##-%#-###%", "4##-#%-%###", "5## %# ###%", "2##-%#-%###", "7##-#%-###%"),
}
_CONTEXTUAL_PII_TEMPLATES = {
    "phone": ("%#########", "%##-####", "0%########", "6## ### ###"),
    "ssn": ("3##%####%",),
}
_NON_PII_TEMPLATES = (
    "20##-0%-1#",
    "1#.0%.19##",
    "0%/2#/20##",
    "19##-19##",
    "20##0%1#",
    "20##-1#-0% 1#:3#:0#",
    "1#:4#:2#",
    "%# ### ###",
    "%##.###.###",
    "$%######.##",
    "%#.######",
    "1#########",
    "1############",
    "978-#-###-#####-#",
    "978##########",
    "%# %# %# %# %# %#",
    "%### ## ##### ###",
    "19## 19## 20## 20##",
    "%######",
    "%########",
    "&&:&&:&&:&&:&&:&&",
    "%.#.9##.#",
    "~ at ~.com",
    "~ at www.~.org",
    "AB## #### ####",
    "XY###############",
    "#####-####",
    "%##-%##",
)
_CONTEXTUAL_NON_PII_TEMPLATES = (
    "################",
    "#### #### #### ####",
    "%##-%##-####",
    "%##-##-####",
    "%#########",
    "#.#.#.#",
)

_FILLER_WORDS = "the a of to and is was for with our your please see from on new my it we number und der de la que et".split()
_SPAN = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_ANNOTATED_SCHEMA = pa.schema({"text": pa.string(), "spans": pa.list_(_SPAN)})


def generate_synthetic_examples(spark: SparkSession, count: int = 4_000) -> DataFrame:
    """Generate `count` texts annotated with their PII `spans`. The output is deterministic."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            list(map(made_up_example, range(count))), _ANNOTATED_SCHEMA
        )
    )


def made_up_example(seed: int) -> dict:
    rng, text, spans = Random(seed), "", []
    for _ in range(rng.randint(1, 3)):
        for _ in range(rng.randint(0, 7)):
            text += rng.choice([_word(rng), rng.choice(_FILLER_WORDS)]) + " "
        has_cue = rng.random() < 0.5
        kind = (
            rng.choice([*_PII_TEMPLATES, "phone", "card"])
            if rng.random() < 0.55
            else None
        )
        if has_cue:
            text += rng.choice((CUES[kind] if kind else NEGATIVE_CUES).split())
            text += rng.choice([" ", ": ", " no. ", " is ", " number is ", " us on "])
        if kind:
            value = _fill_template(
                rng.choice(
                    _PII_TEMPLATES[kind]
                    + _CONTEXTUAL_PII_TEMPLATES.get(kind, ()) * has_cue
                ),
                rng,
            )
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        else:
            value = _fill_template(
                rng.choice(
                    _NON_PII_TEMPLATES + _CONTEXTUAL_NON_PII_TEMPLATES * 2 * has_cue
                ),
                rng,
            )
            value += f" {rng.choice(UNITS.split())}" * (rng.random() < 0.15)
        text += value + rng.choice([" ", " ", ", ", ". ", ".\n", "! ", " | "])
    return {"text": text, "spans": spans}


def _word(rng: Random) -> str:
    return "".join(
        rng.choice("bdfklmnprstv") + rng.choice("aeiou")
        for _ in range(rng.randint(1, 4))
    )


def _fill_template(template: str, rng: Random) -> str:
    alphabets = {"#": "0123456789", "%": "23456789", "&": "0123456789abcdef"}
    value = re.sub(
        "[#%&~]",
        lambda match: (
            _word(rng) if match[0] == "~" else rng.choice(alphabets[match[0]])
        ),
        template,
    )
    checksum_input = re.sub(r"[ .-]", "", value.replace("?", "0"))
    if "??" in value:
        return value.replace("??", f"{98 - iban_remainder(checksum_input):02}")
    return (
        value.replace("?", str(-luhn_remainder(checksum_input) % 10))
        if "?" in value
        else value
    )
