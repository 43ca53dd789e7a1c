"""Replacement of personal data (PII) with realistic surrogates, using only built-in Spark functions.

A mention is a span of text, and its entity is its normalised value: ``(212) 555-0100`` and ``+1 212.555.0100``
are the same entity. Each entity in the corpus gets one surrogate derived from a keyed hash, which is then
formatted to match the layout and case of each mention. Documents without mentions are never shuffled.
"""

import hashlib
import hmac
import warnings
from collections.abc import Callable
from functools import reduce
from string import digits

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.names import (
    FAMILY_NAME_STYLES,
    GIVEN_NAMES,
    ALPHABETS_BY_SCRIPT,
    STREET_TYPES,
    TITLES,
)
from barlake.operators.joins import join_skewed
from barlake.sources.scratch import materialize, materialize_with_count

SECRET_CONFIG_KEY = "spark.barlake.surrogates.secret"
MAX_ATTEMPTS = 64
# Number of collisions between expansions of an entity's candidate space (longer words, or octets of any length).
_ATTEMPTS_PER_WIDTH = 4

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NUMERIC_PII_PATTERNS = {
    "ip_address": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5}",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
    "street_address": rf"[1-9]\d{{0,4}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}}? (?:{'|'.join(STREET_TYPES)})",
}
# Country codes by international bank account number (IBAN) length, per ISO 13616.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT",
    28: "CY|HU|PL",
    31: "MT",
}
_IBAN = "|".join(
    rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"
_EMAIL = rf"(?<![._%+-]){_EMAIL_LOCAL_CHAR}++@(?:[\p{{L}}\p{{N}}-]++\.){{1,8}}\p{{L}}{{2,24}}"
_SECRET = (
    r"(?=[\w+/-]{16})(?:"
    r"""(?<=(?i:token|secret|password|key)["']?\s{0,3}[:=]\s{0,3}["']?)(?=[A-Za-z_+/-]*+\d)[\w+/-]++"""
    r"""|(?<=["'])\p{XDigit}{32,}+(?=["'])"""
    r"|AKIA[0-9A-Z]{16}|gh[pousr]_\w{30,}+)"
)
_STRUCTURED_PII = rf"{_EMAIL}|(?:(?=[\d+(])(?:{'|'.join(_NUMERIC_PII_PATTERNS.values())})|(?=[A-Z][A-Z]\d)(?:{_IBAN})){_END}|{_SECRET}"
# Every _STRUCTURED_PII match contains or follows one of these characters, which are much faster to scan for.
_STRUCTURED_PII_PREFILTER = "[0-9@_K\"']"

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_NAME = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}++"
_PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){_START}"
    rf"(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(_ALL_GIVEN_NAMES)})(?: \p{{Lu}}\.)? {_NAME}(?:[ -]{_NAME})?{_END}"
)


def get_session_secret(spark: SparkSession) -> str:
    """Read ``SECRET_CONFIG_KEY`` from the session, falling back to a public secret suitable only for testing."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        warnings.warn(
            f"{SECRET_CONFIG_KEY} is not set, so anyone can test guesses at what was replaced.",
            stacklevel=2,
        )
    return secret or "for trials only"


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Pseudonymise ``text`` and add or replace ``surrogates``, an array of ``kind``, 1-based ``start`` and ``text``.

    Detects email, IPv4 and street addresses, phone, card and US social security numbers, IBANs, access tokens, and
    names that follow a title or begin with a known given name. Each part of a detected name is replaced throughout
    its document, including where it appears on its own.

    Surrogates preserve the script, gender, layout and case of the original, and pass the checksums that it passes.
    Distinct entities get distinct surrogates, and none matches an entity in the corpus, except that given names are
    permuted among themselves. Surrogates are derived from ``secret``, so keep it and any query plans that use it
    private.

    All rows, including duplicates, and all other columns are preserved. Null text stays null and has no surrogates.
    """
    output_columns = [name for name in docs.columns if name != "surrogates"]
    packed = docs.select(
        F.struct(docs.drop("text", "surrogates")["*"]).alias("row"), "text"
    )
    text = F.col("text")
    has_structured_pii = text.rlike(_STRUCTURED_PII_PREFILTER) & text.rlike(
        f"{_START}(?:{_STRUCTURED_PII})"
    )
    has_mention = (has_structured_pii | text.rlike(_PERSON)).eqNullSafe(True)
    split_docs = materialize(_split_at_mentions(packed.where(has_mention)))
    mentions_expr = "transform(mentions, (found, i) -> struct(i AS place, length(gaps[i]) AS gap, found AS mention))"
    mentions = materialize(
        _with_entities(split_docs.selectExpr("row_id", f"inline({mentions_expr})"))
    )
    surrogate_lookup = assign_surrogates(
        mentions.select("kind", "entity").distinct(), secret
    )
    mapped_mentions = join_skewed(mentions, surrogate_lookup, ["kind", "entity"])
    end_offset = F.sum(F.col("gap") + F.length("text")).over(
        Window.partitionBy("row_id").orderBy("place")
    )
    surrogates = (
        mapped_mentions.withColumn(
            "text", _match_mention_format(F.col("mention"), F.col("surrogate"))
        )
        .withColumn("start", (end_offset - F.length("text") + 1).cast("int"))
        .groupBy("row_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "kind", "text"))).alias(
                "surrogates"
            )
        )
    )
    rewritten_docs = (
        split_docs.join(surrogates, "row_id", "left")
        .withColumn("surrogates", F.coalesce("surrogates", F.array()))
        .select(
            "row",
            _interleave(F.col("gaps"), F.col("surrogates.text")).alias("text"),
            "surrogates",
        )
    )
    unchanged_docs = packed.where(~has_mention).withColumn("surrogates", F.array())
    result = rewritten_docs.unionByName(unchanged_docs).select(
        "row.*", "text", "surrogates"
    )
    return result.select(*(f"`{name}`" for name in output_columns), "surrogates")


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign each distinct (``kind``, ``entity``) pair a ``surrogate`` that is unique within its kind.

    Except for given names, surrogates never match a real entity. On a collision, the lexicographically smallest
    entity keeps the candidate and the others retry.
    """
    key = hashlib.sha256(secret.encode()).hexdigest()
    pending = entities = materialize(entities)
    real_values = entities.where("kind <> 'given_name'").selectExpr(
        "kind", "entity AS surrogate"
    )
    assignments: list[DataFrame] = []
    for attempt in range(MAX_ATTEMPTS):
        seeded = pending.withColumn(
            "seed",
            F.sha2(F.concat_ws("|", F.lit(f"{key}|{attempt}"), "kind", "entity"), 256),
        )
        candidates = materialize(
            seeded.select(
                "kind",
                "entity",
                _generate_candidate(key, attempt // _ATTEMPTS_PER_WIDTH),
            )
        )
        reserved = reduce(
            DataFrame.union,
            (assigned.drop("entity") for assigned in assignments),
            real_values,
        )
        # The empty string sorts before any entity, so reserved values are never reassigned.
        with_reserved = candidates.unionByName(reserved.withColumn("entity", F.lit("")))
        owners = with_reserved.groupBy("kind", "surrogate").agg(
            F.min("entity").alias("owner")
        )
        with_owners, n_collisions = materialize_with_count(
            candidates.join(owners, ["kind", "surrogate"]), "entity <> owner"
        )
        assignments.append(
            with_owners.where("entity = owner").select("kind", "entity", "surrogate")
        )
        if not n_collisions:
            return reduce(DataFrame.union, assignments)
        pending = with_owners.where("entity <> owner").select("kind", "entity")
    raise ValueError(
        f"{n_collisions} entities are left without a surrogate: their format has too few free values."
    )


def _split_at_mentions(docs: DataFrame) -> DataFrame:
    """Split ``text`` into ``mentions`` and the surrounding text segments (``gaps``)."""
    person_mentions = F.array_join(F.regexp_extract_all("text", F.lit(_PERSON), 0), " ")
    names = F.array_except(
        F.regexp_extract_all(person_mentions, F.lit(_NAME), 0), F.lit(TITLES)
    )
    name_pattern = F.concat_ws("|", F.lit("(?!)"), names)
    pattern = F.concat(
        F.lit(f"{_START}(?:{_STRUCTURED_PII}|(?:"), name_pattern, F.lit(f"){_END})")
    )
    return docs.withColumn("pattern", pattern).select(
        "row",
        F.monotonically_increasing_id().alias("row_id"),
        F.regexp_extract_all("text", F.col("pattern"), 0).alias("mentions"),
        F.split("text", F.col("pattern")).alias("gaps"),
    )


def _with_entities(mentions: DataFrame) -> DataFrame:
    mention = F.col("mention")
    name_patterns = {"given_name": "|".join(_ALL_GIVEN_NAMES), "family_name": _NAME}
    patterns = {
        "email": ".+@.+",
        **_NUMERIC_PII_PATTERNS,
        "iban": _IBAN,
        **name_patterns,
    }
    kinds = (
        F.when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in patterns.items()
    )
    entity = _case_by_kind(
        mention,
        email=F.lower(mention),
        card=_extract_digits(mention),
        national_id=_extract_digits(mention),
        iban=F.translate(mention, " ", ""),
        phone=F.regexp_replace(
            F.regexp_replace(mention, r"[^+\d]", ""), r"^\+?1(?=\d{10}$)", ""
        ),
        secret=F.when(mention.rlike(r"^\p{XDigit}+$"), F.lower(mention)).otherwise(
            mention
        ),
    )
    return mentions.withColumn("kind", F.coalesce(*kinds, F.lit("secret"))).withColumn(
        "entity", entity
    )


def _generate_candidate(key: str, extra_width: int) -> Column:
    """Generate a candidate ``surrogate`` for each ``entity`` from its ``seed``."""
    entity = F.col("entity")
    padded = F.concat(
        F.repeat(F.regexp_extract(entity, r"[\p{L}\p{N}]", 0), extra_width), entity
    )
    is_hex = entity.rlike(r"^\p{XDigit}+$")
    return _case_by_kind(
        F.when(is_hex, _scramble(entity, _get_hex_alphabet)).otherwise(
            _scramble_between(entity, "^(AKIA|gh._)", "$")
        ),
        email=_scramble_between(padded, "^", r"\.[^.]+$"),
        ip_address=_generate_ip_address(entity, any_length=extra_width > 1),
        card=_generate_card_number(entity),
        iban=_generate_iban(entity),
        street_address=_generate_street_address(entity, 2 + extra_width),
        national_id=_scramble(entity, _get_alphabet),
        phone=_scramble_between(entity, r"^\+\d\d", "$"),
        given_name=_generate_given_name(entity, key),
        family_name=_generate_family_name(entity, 2 + extra_width),
    ).alias("surrogate")


def _match_mention_format(mention: Column, surrogate: Column) -> Column:
    old_digits = _extract_digits(mention)
    new_digits = _extract_digits(surrogate)
    with_trunk_prefix = F.concat(
        F.left(old_digits, F.length(old_digits) - F.length(new_digits)), new_digits
    )
    formatted_number = _interleave(
        F.split(mention, r"\d"), F.split(with_trunk_prefix, "")
    )
    case_matched_chars = F.zip_with(
        F.split(surrogate, ""),
        F.split(mention, ""),
        lambda a, b: F.when(b != F.lower(b), F.upper(a)).otherwise(a),
    )
    return _case_by_kind(
        surrogate,
        iban=_interleave(F.split(mention, r"\S"), F.split(surrogate, "")),
        **dict.fromkeys(["card", "national_id", "phone"], formatted_number),
        **dict.fromkeys(["email", "secret"], F.array_join(case_matched_chars, "")),
    )


def _case_by_kind(default: Column, **cases: Column) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind, value) for kind, value in cases.items()),
        default,
    )


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _interleave(gaps: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, values, lambda gap, value: F.concat_ws("", gap, value)), ""
    )


def _random_below(limit: Column | int, salt: Column | int) -> Column:
    return F.pmod(F.xxhash64("seed", F.lit(salt)), F.lit(limit)).cast("int")


def _random_letter(alphabet: Column, salt: Column | int) -> Column:
    return F.substr(alphabet, _random_below(F.length(alphabet), salt) + 1, F.lit(1))


def _get_alphabet(character: Column) -> Column:
    """Return the replacement alphabet for a character, or null for punctuation, which is left unchanged."""
    return F.coalesce(
        F.when(character.rlike(r"\p{N}"), digits),
        F.when(character.rlike("[A-Z]"), ALPHABETS_BY_SCRIPT["Latin"].upper()),
        *(
            F.when(character.rlike(rf"\p{{Is{script}}}"), letters)
            for script, letters in ALPHABETS_BY_SCRIPT.items()
        ),
        F.when(character.rlike(r"\p{L}"), ALPHABETS_BY_SCRIPT["Latin"]),
    )


def _get_hex_alphabet(character: Column) -> Column:
    return F.when(character <= "9", digits).otherwise("abcdef")


def _scramble(text: Column, get_alphabet: Callable[[Column], Column]) -> Column:
    alphabets = F.transform(
        F.split(text, ""),
        lambda character: F.coalesce(get_alphabet(character), character),
    )
    return F.array_join(
        F.transform(alphabets, lambda alphabet, index: _random_letter(alphabet, index)),
        "",
    )


def _scramble_between(text: Column, prefix_pattern: str, suffix_pattern: str) -> Column:
    """Scramble ``text``, preserving the parts that match ``prefix_pattern`` and ``suffix_pattern``."""
    prefix = F.regexp_extract(text, prefix_pattern, 0)
    suffix = F.regexp_extract(text, suffix_pattern, 0)
    middle = F.substr(
        text, F.length(prefix) + 1, F.length(text) - F.length(prefix) - F.length(suffix)
    )
    return F.concat(prefix, _scramble(middle, _get_alphabet), suffix)


def _generate_ip_address(address: Column, any_length: bool) -> Column:
    def generate_octet(octet: Column, index: Column) -> Column:
        if any_length:
            return _random_below(256, index)
        min_value, n_values = (
            F.element_at(F.lit(table), F.length(octet))
            for table in ([1, 10, 100], [9, 90, 155])
        )
        return min_value + _random_below(n_values, index)

    return F.array_join(
        F.transform(F.split(address, r"\."), generate_octet).cast("array<string>"), "."
    )


def _generate_card_number(number: Column) -> Column:
    """Generate a card number with the original's first digit (the card network) and Luhn checksum."""

    def compute_luhn_sum(text: Column) -> Column:
        terms = F.transform(
            F.split(F.reverse(text), ""),
            lambda digit, index: F.when(
                index % 2 == 1, F.translate(digit, digits, "0246813579")
            ).otherwise(digit),
        )
        return F.aggregate(
            terms, F.lit(0), lambda total, term: total + term.cast("int")
        )

    middle = F.substr(number, F.lit(2), F.length(number) - 2)
    body = F.concat(
        F.left(number, F.lit(1)), _scramble(middle, lambda _: F.lit(digits))
    )
    return F.concat(
        body,
        F.pmod(
            compute_luhn_sum(number) - compute_luhn_sum(F.concat(body, F.lit("0"))), 10
        ).cast("string"),
    )


def _generate_iban(number: Column) -> Column:
    """Generate an IBAN with the same country code, a new account number and valid mod-97 check digits."""
    country = F.left(number, F.lit(2))
    account = _scramble(F.substr(number, F.lit(5)), _get_alphabet)
    characters = F.split(F.concat(account, country, F.lit("00")), "")
    values = F.transform(
        characters, lambda character: F.conv(character, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )
    return F.format_string("%s%02d%s", country, 98 - remainder, account)


def _generate_street_address(address: Column, n_syllables: int) -> Column:
    """Generate a synthetic address with the same house number length and street type."""
    min_number = F.pow(10, F.instr(address, " ") - 2).cast("int")
    number = min_number + _random_below(9 * min_number, -2)
    return F.concat_ws(
        " ",
        number,
        _generate_family_name(address, n_syllables),
        F.substring_index(address, " ", -1),
    )


def _generate_given_name(name: Column, key: str) -> Column:
    """Map a name to the next in a keyed ordering of its list. The mapping is one-to-one with no fixed points."""
    pairs = []
    for names in GIVEN_NAMES.values():
        permuted = sorted(
            names,
            key=lambda given_name: hmac.digest(
                key.encode(), given_name.encode(), "sha256"
            ),
        )
        pairs += [
            f"{old}:{new}" for old, new in zip(permuted, permuted[1:] + permuted[:1])
        ]
    return F.str_to_map(F.lit(",".join(pairs)))[name]


def _generate_family_name(name: Column, n_syllables: int) -> Column:
    def get_style_field(field: str) -> Column:
        cases = (
            F.when(name.rlike(style.pattern), F.lit(getattr(style, field)))
            for style in FAMILY_NAME_STYLES
        )
        return F.coalesce(*cases)

    alphabets = F.flatten(
        F.array_repeat(
            F.array(get_style_field("consonants"), get_style_field("vowels")),
            n_syllables,
        )
    )
    stem = F.array_join(
        F.transform(alphabets, lambda alphabet, index: _random_letter(alphabet, index)),
        "",
    )
    endings = get_style_field("endings")
    return F.concat(F.initcap(stem), F.get(endings, _random_below(F.size(endings), -1)))
