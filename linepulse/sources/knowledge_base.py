"""Parse the root cause lists written by network engineers, whose indicators are short French phrases.

A phrase is a feature name followed by one or more conditions joined by ``et`` and ``ou``. A condition is a threshold,
a range, a ratio to another feature, or a behaviour over time. A phrase is rejected if any part fails to parse.
"""

import re
import unicodedata
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from linepulse.families import FAMILIES, Family
from linepulse.operators.indicators import Rules
from linepulse.sources.schemas import TABLES
from linepulse.toolkit import files
from linepulse.toolkit.small_tables import create_local_dataframe

# Patterns for each feature's aliases and storage unit, in lower case and without accents.
MEASURE_PATTERNS = {
    "temperature_c": ("temperature", "°c"),
    "rx_power_dbm": ("rx ?power|puissance recue", "dbm"),
    "bias_current_ua": ("bias ?current|courant laser", "[μu]a"),
    "supply_voltage_v": ("supply ?voltage|tension", "v"),
    "downstream_curr_rate_kbps": ("downstreamcurrrate|debit courant", "kbps"),
    "downstream_max_rate_kbps": ("downstreammaxrate|debit maximal", "kbps"),
    "snr_margin_down_db": ("snr ?margin|snr", "db"),
    "attenuation_down_db": ("attenuation", "db"),
    "crc_errors_total": ("crc ?errors|erreurs crc", "erreurs"),
}
# Patterns for the French terms that describe a feature's behaviour over time.
BEHAVIOUR_PATTERNS = {
    "unstable": r"(instable|fluctuant|variable|intermittent|changeant)e?s?",
    "steady": r"stables?",
    "rising": r"en (augmentation|hausse)|croissante?s?",
    "falling": r"en (baisse|degradation|diminution)|diminuant|decroissante?s?",
}
# Qualifiers and explanatory words that do not affect the parsed condition.
EMPHASIS_PATTERN = r"\b(tres|legerement|progressi\w+|frequemment|avec \w+ variations|sans raison \w+|a chaque \w+)\b"
GRADE_PATTERN = r"(?:(?:normal|excellent|parfait|faible|eleve)e? )?"
NUMBER_PATTERN = r"(-?\d+(?:\.\d+)?)"
FAR_BELOW = 0.5
CLOSE_TO = 0.9
CLEAR_PEAK_DROP = 1.999999


class BoundsCheck(NamedTuple):
    """Exclusive bounds on a feature's latest value; None means unbounded."""

    feature: str
    above: float | None
    below: float | None


class ParsedPhrase(NamedTuple):
    """A parsed indicator: a SQL ``condition`` on a device's history, and ``checks``, any one of which satisfies it."""

    condition: str
    checks: tuple[BoundsCheck, ...] = ()


class KnowledgeBase(NamedTuple):
    """The cause ``catalog``, the ``rules`` for each family, and the phrases that failed to parse (``unread``)."""

    catalog: DataFrame
    rules: dict[str, Rules]
    unread: list[dict[str, str]]


def read_knowledge_base(spark: SparkSession, folder: str) -> KnowledgeBase:
    """Read ``<folder>/<family>.json``: arrays of objects with ``Cause``, ``Indicators`` and ``Description``.

    Cause IDs are assigned in file order. The files are maintained by hand, so they are small enough for the driver.
    """
    rows = []
    rules = {family.name: {} for family in FAMILIES}
    unparsed = []
    for family in FAMILIES:
        for entry in files.read_json(spark, f"{folder}/{family.name}.json"):
            cause, parsed_phrases = entry["Cause"], []
            for phrase in entry["Indicators"]:
                if parsed := parse_indicator(phrase, family):
                    parsed_phrases.append(parsed)
                else:
                    unparsed.append(
                        {"family": family.name, "cause": cause, "indicator": phrase}
                    )
            rules[family.name][cause] = [parsed.condition for parsed in parsed_phrases]
            checks = [
                check._asdict() for parsed in parsed_phrases for check in parsed.checks
            ]
            cause_fields = (cause, entry["Indicators"], entry["Description"])
            rows.append((len(rows) + 1, family.name, *cause_fields, None, checks, None))
    return KnowledgeBase(
        create_local_dataframe(spark, TABLES["cause_catalog"], rows), rules, unparsed
    )


def parse_indicator(phrase: str, family: Family) -> ParsedPhrase | None:
    """Parse an indicator phrase for a device family, returning None if any part fails to parse."""
    text = "".join(
        char
        for char in unicodedata.normalize("NFKD", phrase.lower())
        if not unicodedata.combining(char)
    )
    # Keep parenthesised text that contains digits; otherwise it is a comment and is dropped.
    text = re.sub(
        r"[()]",
        " ",
        re.sub(
            rf"\(\D*\)|{EMPHASIS_PATTERN}", " ", re.sub(r"(?<=\d),(?=\d)", ".", text)
        ),
    )
    text = re.sub(
        rf"entre {NUMBER_PATTERN} et {NUMBER_PATTERN}", r"\1-\2", " ".join(text.split())
    )
    if re.fullmatch(
        r"(degradation|baisse)( \w+)? aux heures de pointe( 18h-23h)?", text
    ):
        return ParsedPhrase(f"{family.signal}.peak_drop > {CLEAR_PEAK_DROP}")
    if re.fullmatch(r"\D*\bplusieurs\b\D*\bsimultanement", text):
        return ParsedPhrase("neighbours_unhealthy")
    feature, rest = _split_feature_prefix(text, family)
    clauses = [
        [_parse_condition(term, feature, family) for term in clause.split(" et ")]
        for clause in rest.split(" ou ")
    ]
    if feature is None or not all(map(all, clauses)):
        return None
    condition = " OR ".join(
        " AND ".join(dict.fromkeys(term.condition for term in clause))
        for clause in clauses
    )
    return ParsedPhrase(
        condition,
        tuple(
            check
            for clause in clauses
            if len(clause) == 1
            for check in clause[0].checks
        ),
    )


def _split_feature_prefix(text: str, family: Family) -> tuple[str | None, str]:
    """Return the feature named at the start of ``text`` (or None) and the remaining text."""
    for feature in family.features:
        if match := re.match(rf"({feature}|{MEASURE_PATTERNS[feature][0]})\b ?", text):
            return feature, text[match.end() :]
    return None, text


def _parse_condition(
    text: str, feature: str | None, family: Family
) -> ParsedPhrase | None:
    if feature is None:
        return None
    value_pattern = rf"{NUMBER_PATTERN}(?: ?{MEASURE_PATTERNS[feature][1]})?"
    for behaviour, pattern in BEHAVIOUR_PATTERNS.items():
        if re.fullmatch(pattern, text):
            return ParsedPhrase(f"{feature}.{behaviour}")
    if match := re.fullmatch(rf"{GRADE_PATTERN}{NUMBER_PATTERN}-{value_pattern}", text):
        low, high = sorted(map(float, match.groups()))
        return ParsedPhrase(
            f"{feature}.last BETWEEN {low} AND {high}",
            (BoundsCheck(feature, low, high),),
        )
    if match := re.fullmatch(
        rf"{GRADE_PATTERN}([<>]) ?{value_pattern}( stable| en continu)?", text
    ):
        op, threshold = match[1], float(match[2])
        if match[3] == " en continu":
            return ParsedPhrase(
                f"{feature}.{'lowest' if op == '>' else 'highest'} {op} {threshold}"
            )
        if match[3] == " stable":
            return ParsedPhrase(f"{feature}.last {op} {threshold} AND {feature}.steady")
        check = (
            BoundsCheck(feature, threshold, None)
            if op == ">"
            else BoundsCheck(feature, None, threshold)
        )
        return ParsedPhrase(f"{feature}.last {op} {threshold}", (check,))
    if match := re.fullmatch(
        rf"(<<|proche d[eu]|([<>]) ?{NUMBER_PATTERN} ?% d[eu]) (.+)", text
    ):
        other_feature, rest = _split_feature_prefix(match[4], family)
        default_comparison = ("<", FAR_BELOW) if match[1] == "<<" else (">", CLOSE_TO)
        op, ratio = (
            (match[2], float(match[3]) / 100) if match[2] else default_comparison
        )
        if other_feature and not rest:
            return ParsedPhrase(f"{feature}.last {op} {ratio} * {other_feature}.last")
    return None
