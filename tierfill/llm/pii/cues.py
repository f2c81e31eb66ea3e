"""Context keywords (cues) for each kind of value, in English, German, French and Spanish.

Cues are used only as a feature for the boosted trees: the distance from a candidate to the nearest
cue. This lets the model generalise from one phrase to other phrases and languages.
"""

import re
import unicodedata

HARMLESS = "harmless"

# Lowercase, unaccented whole words, where "*" is a wildcard for any letters.
CUES = {
    "telephone": """call* *phone* tel mobil* cell* fax* dial* ring text whatsapp reach* landline
        contact* *telefon* ruf* anruf* handy* erreich* durchwahl festnetz*
        appel* rappel* portable joign* joindre llam* movil celular""",
    "identity": """ssn social passport* tax taxpayer licen?e insurance identi*
        *reisepass* passnummer *ausweis* steuer* *versicherung* fuhrerschein*
        passeport sociale secu permis fiscal dni nie nif pasaporte cedula""",
    "birthday": "born birth* dob bday geb geboren geburts* ne nee naissance naci* cumpleanos",
    "secret": """password* passwd passcode passphrase pwd pw secret* *token* key apikey bearer
        credential* login *passwort* *kennwort* *schlussel* zugangs*
        passe mdp cle jeton contrasena clave""",
    HARMLESS: """order* invoice* ticket serial ref reference sku item model part isbn tracking total
        version release* build commit checksum sha md hash published updated founded due
        bestell* rechnung* artikel* serien* sendung* modell veroffentlicht gegrundet
        commande facture serie suivi modele publie* fonde*
        pedido factura referencia seguimiento modelo publicad* fundad*""",
}

# Number of words before a candidate to search for cues.
CUE_WINDOW_WORDS = 6

_PATTERNS = {
    kind: re.compile("|".join(words.replace("*", ".*").replace("?", ".").split()))
    for kind, words in CUES.items()
}
_ACCENT = re.compile(r"[\u0300-\u036f]")
_INITIAL = re.compile(r"\b([a-z])\.(?=[a-z]\b)")


def cue_distances(left_context: str, kind: str) -> list[int]:
    """Return the distances in words to the nearest preceding ``kind`` cue and harmless cue."""
    normalized = _ACCENT.sub("", unicodedata.normalize("NFKD", left_context.lower()))
    nearest_words = re.findall("[a-z]+", _INITIAL.sub(r"\1", normalized))[
        : -CUE_WINDOW_WORDS - 1 : -1
    ]

    def distance_to(cue: re.Pattern | None) -> int:
        distances = (
            i for i, word in enumerate(nearest_words) if cue and cue.fullmatch(word)
        )
        return next(distances, CUE_WINDOW_WORDS)

    return [distance_to(_PATTERNS.get(kind)), distance_to(_PATTERNS[HARMLESS])]
