"""Word lists and alphabets by script, used to detect personal names and generate pseudonyms."""

from typing import NamedTuple

# Honorifics that precede a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Sr Sra".split()

# Street name suffixes.
STREET_TYPES = "Avenue Boulevard Lane Road Street Terrace".split()

# Common given names, keyed by script and gender. A name is replaced with another from the same list.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amanda Ana Anna Barbara Camille Carmen Catherine Charlotte Claudia Elena Elizabeth Emily Emma Fatima
        Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria Marie Mary
        Monika Nancy Olivia Patricia Priya Sabine Sarah Sophie Susan""".split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David Edward Francisco George Hans
        Henry Jacques James Javier John Joseph José Juan Kevin Klaus Luis Matthew Michael Miguel Mohammed Nicolas
        Paul Peter Pierre Rahul Richard Robert Stefan Steven Thomas William""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Lower-case letters to draw from. Letters of any other script are replaced by Latin ones.
ALPHABETS_BY_SCRIPT = {
    "Cyrillic": "абвгдежзиклмнопрстуфхцчшэюя",
    "Greek": "αβγδεζηθικλμνξοπρτυφχψω",
    "Arabic": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    "Han": "山川田中林木水火天大小文方月日明华安平",
    "Latin": "abcdefghijklmnopqrstuvwxyz",
}


class FamilyNameStyle(NamedTuple):
    """Rule for replacing a family name matching ``pattern`` with consonant-vowel syllables and one of ``endings``."""

    pattern: str
    consonants: str
    vowels: str
    endings: list[str]


# The first matching style is used. Russian and Greek family names have gendered endings.
FAMILY_NAME_STYLES = [
    FamilyNameStyle(
        r"(?:[ое]ва|ёва|[иы]на|ая)$",
        "бвгдзклмнпрст",
        "аеиоу",
        ["нова", "лева", "рина", "вская"],
    ),
    FamilyNameStyle(
        r"\p{IsCyrillic}", "бвгдзклмнпрст", "аеиоу", ["нов", "лев", "рин", "вский"]
    ),
    FamilyNameStyle(r"ς$", "βγδκλμνπρτ", "αειο", ["πουλος", "δάκης", "λίδης"]),
    FamilyNameStyle(r"\p{IsGreek}", "βγδκλμνπρτ", "αειο", ["πούλου", "δάκη", "λίδου"]),
    FamilyNameStyle(
        r"",
        "bdfghklmnprstvw",
        "aeiou",
        ["son", "ley", "ton", "ner", "man", "ford", "rez", "lin"],
    ),
]
