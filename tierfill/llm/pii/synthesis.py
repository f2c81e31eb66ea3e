"""Generate synthetic training examples for users who have no annotated texts.

Random PII values and hard negatives are inserted between words from the user's own corpus, with
and without the cue phrases that usually precede them. The examples are used only to train the
detector and never appear in its inference input or results.
"""

import re
import string
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.llm.corpus import sanitized_text
from tierfill.llm.pii.detector import SPANS_ARROW, SPANS_SQL
from tierfill.llm.steps import materialize_to_scratch


class ValueFamily(NamedTuple):
    """Cue phrases and value templates for one PII ``kind``, or for negatives if it is ``None``."""

    kind: str | None
    leads: str
    formats: str


# Each placeholder in a template is replaced with a random character from its alphabet.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "%": string.digits + "abcdef",
    "&": string.digits + string.ascii_uppercase,
    "*": string.digits + string.ascii_letters,
}
_DATE_TEMPLATES = (
    "19##-0#-1#|200#-1#-2#|1#/0#/19##|#/2#/19##|2#.0#.19##|0#-1#-##|#.#.19##|0#/1#/200#"
    "|1# ^~{4} 19##|^~{6} #, 19##|2#. ^~{5} 200#|# de ~{5} de 19##|2# ~{7} 19##|^~~ 1#th, 19##"
)
_NUMBER_TEMPLATES = (
    "#{9}|#{10}|#{11}|0#{9}|0#{10}|### ### ###|0### #{7}|0## #{8}|###-####|### ## ## ##"
)
_CODE_TEMPLATES = (
    "#{9}|#{11}|^#{8}|^#{7}^|#{8}^|^^#{6}^|##^^#{5}|^^^#{6}|## ### ### ###|1#{14}"
)
_PASSWORD_TEMPLATES = (
    "*{7}#|#*{13}|~{7}##|%{17}#|^~{5}20##!|~{5}#{4}~|^~#~~#~{4}#|~#~~#~_#{3}|^@~~~#~~#"
)

# Alternatives are separated by "|", and "{n}" repeats the preceding character n times.
VALUE_FAMILIES = (
    ValueFamily(
        "telephone", "|call |phone: ", "(###) ###-####|###-###-####|###.###.####"
    ),
    ValueFamily(
        "telephone", "|tel. |mobile ", "0# ## ## ## ##|(0##) #### ####|0### ### ####"
    ),
    ValueFamily(
        "telephone",
        "call |phone |tel: |fax |mobile: |phone number |cellphone ",
        _NUMBER_TEMPLATES,
    ),
    ValueFamily(
        "telephone",
        "Telefon |Rufnummer: |téléphone |tél. |teléfono: |móvil ",
        _NUMBER_TEMPLATES,
    ),
    ValueFamily("identity", "|ssn |social security number ", "###-##-####"),
    ValueFamily(
        "identity",
        "ssn: |passport |passport no. |taxpayer id |identity card ",
        _CODE_TEMPLATES,
    ),
    ValueFamily(
        "identity",
        "Reisepass |Steuernummer: |passeport |identité: |DNI: |pasaporte ",
        _CODE_TEMPLATES,
    ),
    ValueFamily(
        "birthday", "born |born on |date of birth: |dob |birthday ", _DATE_TEMPLATES
    ),
    ValueFamily(
        "birthday",
        "geboren am |Geburtsdatum: |naissance: |né |nacimiento: |nacido ",
        _DATE_TEMPLATES,
    ),
    ValueFamily(
        "account", "|iban |iban: |pay to ", "DE#{20}|FR## #### #### #### #### #### ###"
    ),
    ValueFamily(
        "account", "|account ", "GB## ^^^^ #### #### #### ##|NL##^^^^#{10}|ES#{22}"
    ),
    ValueFamily(
        "device",
        "|from |address ",
        "2001:db8:%{4}:%{4}:%{3}:%{4}:%{2}:%{4}|2001:db8::%{4}:%%",
    ),
    ValueFamily("device", "|mac ", "%%:%%:%%:%%:%%:%%|fe80::%{4}:%{4}:%{4}:%{4}"),
    ValueFamily(
        "mailbox",
        "|write to |email ",
        "~{6} at ~{7} dot com|~{4}.~{7} [at] ~{5} [dot] org",
    ),
    ValueFamily(
        "mailbox", "|contact ", "~{5}##(at)~{8}(dot)net|~{7} AT ~{4} DOT co DOT uk"
    ),
    ValueFamily(
        "secret",
        'password=|password: |passwd=|pwd = "|secret: ',
        "*{8}|*{14}|~{7}##|%{18}",
    ),
    ValueFamily(
        "secret",
        'password |password: |passcode |pwd=|secret "|login: |key ',
        _PASSWORD_TEMPLATES,
    ),
    ValueFamily(
        "secret",
        "Passwort |Kennwort: |mot de passe |mdp: |contraseña |clave: ",
        _PASSWORD_TEMPLATES,
    ),
    ValueFamily(
        "secret",
        'token = "|token=|api_key=|api key: |bearer ',
        "%{32}|%{40}|*{24}#|*{43}#",
    ),
    ValueFamily("secret", "|key ", "^^^^#&{15}|~~~_*{35}#|~~-*{31}#"),
    ValueFamily(
        None,
        "|order |invoice no. |ticket #|serial |ref: ",
        "#{7}|#{9}|#{10}|#{13}|^^#{7}",
    ),
    ValueFamily(
        None, "|on |published |updated: |since |am ", f"{_DATE_TEMPLATES}|202#-0#-1#"
    ),
    ValueFamily(
        None,
        "|||Bestellung |Rechnung: |commande |facture |pedido |factura: ",
        _NUMBER_TEMPLATES,
    ),
    ValueFamily(
        None, "|||sku |model |Artikel: |référence |modelo |tracking ", _CODE_TEMPLATES
    ),
    ValueFamily(
        None,
        "|||am |le |el |date: |veröffentlicht |publié |publicado ",
        _DATE_TEMPLATES,
    ),
    ValueFamily(
        None,
        '|||user |build: |Modell |file: |called "|série |archivo ',
        _PASSWORD_TEMPLATES,
    ),
    ValueFamily(
        None,
        "|total |about |$",
        "### ### ###|#.###.###|#####.##|19##-20##|## ## ## ##|#{16}",
    ),
    ValueFamily(None, "|version |release |section ", "#.##.##|#.#.####|##.#.#####.###"),
    ValueFamily(
        None, "|isbn |part ", "978-#-###-#####-#|#-####-####-#|^^##^^^^####|#####-####"
    ),
    ValueFamily(None, "|at |time ", "1#:3#:0#|#:2#:5#|~~~::add"),
    ValueFamily(
        None,
        "|commit |sha256: |checksum=|md5 |id=",
        "%{32}|%{40}|%{64}|%{8}-%{4}-%{4}-%{12}",
    ),
    ValueFamily(
        None,
        'name=|note: |status = "|colour: |type=|: ',
        "~{6}|~{11}|^~{7}|~{5}_~{6}|#{6}",
    ),
    ValueFamily(
        None, "|see ", "https://~{7}.org/~{5}|~{6}_~{8}_20##|~{5}-~{7}-~{4}-##"
    ),
    ValueFamily(
        None, "|we ", "look at the dot on|stared at a dot in|point at each dot and"
    ),
)

_WORD_PATTERN = re.compile(r"(?<!\S)[^\W\d_]{1,30}[.,]?(?!\S)")


def generate_synthetic_examples(
    docs: DataFrame, sample_size: int = 200, examples: int = 16_000
) -> DataFrame:
    """Generate about ``examples`` rows of ``text``, ``spans`` and the cue ``phrase``, if any.

    Filler words come from the full text of ``sample_size`` documents, sampled by hash.
    """
    texts = docs.select(sanitized_text().alias("text")).withColumn(
        "seed", F.xxhash64("text")
    )
    seeds = materialize_to_scratch(
        texts.select("seed").orderBy("seed").limit(sample_size).distinct()
    )
    sampled_docs = texts.join(F.broadcast(seeds), "seed").distinct()
    examples_per_doc = examples // max(seeds.count(), 1)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc in (row for batch in batches for row in batch.to_pylist()):
            rng, words = Random(doc["seed"]), _WORD_PATTERN.findall(doc["text"]) or [
                "the"
            ]
            text, spans, phrase = zip(
                *(
                    _generate_example(words, rng)
                    for _ in range(max(examples_per_doc, 1))
                )
            )
            columns = [
                text,
                pa.array(spans, SPANS_ARROW),
                pa.array(phrase, pa.string()),
            ]
            yield pa.record_batch(columns, names=["text", "spans", "phrase"])

    return sampled_docs.mapInArrow(
        generate_batches, f"text string, spans {SPANS_SQL}, phrase string"
    )


def _generate_example(
    words: list[str], rng: Random
) -> tuple[str, list[tuple], str | None]:
    family = rng.choice(VALUE_FAMILIES)
    phrase, template = (rng.choice(options.split("|")) for options in family[1:])
    expanded_template = re.sub(
        r"(.)\{(\d+)\}", lambda match: match[1] * int(match[2]), template
    )
    value = "".join(
        rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char)) for char in expanded_template
    )
    before, after = (rng.choices(words, k=rng.randrange(6)) for _ in range(2))
    # In natural text, a few words may separate the cue phrase from the value.
    between = rng.choices(
        words, k=rng.choice([0, 0, 1, 2, 3, 4]) * phrase.endswith(" ")
    )
    prefix = " ".join([*before, phrase]) + "".join(f"{word} " for word in between)
    suffix = '"' if phrase.endswith('"') else rng.choice(["", "", ".", ","])
    spans = (
        [(family.kind, len(prefix), len(prefix) + len(value))] if family.kind else []
    )
    return " ".join([prefix + value + suffix, *after]), spans, phrase or None
