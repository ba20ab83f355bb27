"""Lowercase seed word lists for the PII labelers, covering English, German, French and Spanish."""


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names and surnames.
GIVEN_NAMES = _words(
    """alice ana andreas anna antonio barbara camille carlos carmen claire daniel david elizabeth emma hans james jane
    javier jean jennifer john josé juan julia klaus laura linda lucas maria marie maría mary michael monika nicolas
    patricia paul peter pierre richard robert sabine sarah sophie susan thomas ursula william wolfgang"""
)
SURNAMES = _words(
    """becker bernard brown davis dubois durand fernández fischer garcia garcía gonzález hoffmann johnson jones leroy
    lópez martin martínez meyer miller moreau müller petit rodríguez schmidt schneider smith sánchez taylor wagner
    weber williams wilson"""
)

# Words indicating that a capitalised phrase is a place, an organisation or a title rather than a person.
NON_PERSON_WORDS = _words(
    """airport bank college company corporation foundation general hospital hotel inc institute library licence license
    ltd museum national park prize public school states street united university"""
)
STREET_TYPES = _words(
    "ave avenue blvd boulevard court drive lane place rd road square st street terrace way"
)
# Street types used as prefixes in French and Spanish, and as suffixes in German.
STREET_PREFIXES = _words(
    "allée avenida avenue boulevard calle camino carrera chemin impasse paseo place plaza quai rue"
)
STREET_SUFFIXES = (
    "allee",
    "damm",
    "gasse",
    "platz",
    "strasse",
    "straße",
    "str.",
    "ufer",
    "weg",
)
EMAIL_TLDS = _words("at ca ch com de edu es eu fr gov io mx net org uk")

# Payment card network prefixes and common international dialling codes.
CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
DIALLING_CODES = (
    "+1",
    "+33",
    "+34",
    "+39",
    "+41",
    "+43",
    "+44",
    "+49",
    "+52",
    "+55",
    "+61",
    "+81",
    "+86",
    "+91",
)

# Keywords that typically precede each PII kind.
CONTEXT_KEYWORDS = {
    "email": _words("contact correo courriel email mail write"),
    "ip": _words("client host ip login"),
    "card": _words("card carte credit debit karte kreditkarte tarjeta"),
    "phone": _words(
        "call cell fax handy mobile móvil phone tel telefon telephone teléfono téléphone"
    ),
    "iban": _words("account compte cuenta iban konto"),
    "ssn": _words("security ssn taxpayer"),
    "birth_date": _words(
        "birth birthday born dob geboren geburtsdatum nacida nacido naissance né née"
    ),
    "address": _words(
        "address adresse dirección habite live lives resides ship vive wohnt"
    ),
    "name": _words(
        "dear dr frau herr madame miss monsieur mr mrs ms name patient prof señor señora signed sincerely"
    ),
}

# Keywords that typically precede a number or name that is not PII.
NEGATIVE_CONTEXT_KEYWORDS = _words(
    "article build chapter invoice isbn item model order part release serial sku tracking version"
)
