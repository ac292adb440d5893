"""Find personal data in texts.

Patterns propose spans, checksums confirm those kinds that have one, and words
close by raise the score of kinds that are ambiguous on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arborcast.llm import expressions as X
from arborcast.sources.tables import read_table

# The possessive quantifiers find the same matches as greedy ones here, without
# going back over long runs. \G admits a match that starts where the last one ended.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
ACCOUNT = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
IDENTITY = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
LOCAL_PHONE = r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])"

ACCOUNT_WORDS = r"(?i)\b(iban|account|bank|konto|compte|cuenta)\b"
IDENTITY_WORDS = r"(?i)\b(ssn|social security|tax|identity|passport|id)\b"
PHONE_WORDS = r"(?i)\b(phone|tel|telephone|call|mobile|cell|fax)\b"

KINDS = ("email", "ip", "card", "phone", "account", "identity", "local_phone")
MIN_SCORE = 0.5
CONTEXT = 40
SHORTEST = 11  # characters of the shortest match that is judged by its context


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in the check digit of the Luhn formula."""
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.ascii(F.substring(backwards, i, F.lit(1))) - 48
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an international account number has the right check digits."""
    bare = F.translate(account, " ", "")
    turned = F.concat(F.substring(bare, F.lit(5), F.length(bare)), F.left(bare, F.lit(4)))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def digits_of(value: Column) -> Column:
    """The digits in a matched string."""
    return F.regexp_replace(value, "[^0-9]", "")


def scored(spans: Column, base: float, near: str, bonus: float = 0.4) -> Column:
    """Spans whose score, raised by a telling word close by, reaches the minimum."""
    return F.filter(spans, lambda s: F.lit(base) + F.when(
        s["before"].rlike(near) | s["after"].rlike(near), bonus).otherwise(0.0) >= MIN_SCORE)


def proposals(text: Column) -> dict[str, Column]:
    """Confirmed spans of each kind in a text that isn't null."""
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    length = lambda s: F.length(digits_of(s["value"]))
    only = lambda has, spans: F.when(has, spans).otherwise(X.no_spans())
    return {
        "email": only(text.contains("@"), X.matches(text, EMAIL)),
        "ip": only(text.rlike(r"[0-9]\.[0-9]++\.[0-9]"), F.filter(
            X.matches(text, ADDRESS), lambda s: s["value"].rlike(rf"^{octet}(?:\.{octet}){{3}}$"))),
        "card": only(text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), F.filter(
            X.matches(text, CARD), lambda s: F.when(length(s).between(12, 19), passes_luhn(digits_of(s["value"]))).otherwise(False))),
        "phone": only(text.contains("+"), F.filter(X.matches(text, PHONE), lambda s: length(s).between(9, 15))),
        "account": only(text.rlike(r"[A-Z]{2}[0-9]{2}"), scored(F.filter(
            X.matches(text, ACCOUNT, CONTEXT, SHORTEST), lambda s: passes_mod97(s["value"])), 0.6, ACCOUNT_WORDS)),
        "identity": only(text.rlike(r"[0-9]-[0-9]{2}-[0-9]{4}"), scored(
            X.matches(text, IDENTITY, CONTEXT, SHORTEST), 0.3, IDENTITY_WORDS)),
        "local_phone": only(text.rlike(r"[0-9]{3}[\x20.-][0-9]{4}"), scored(
            X.matches(text, LOCAL_PHONE, CONTEXT, SHORTEST), 0.3, PHONE_WORDS)),
    }


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``found``: per document the spans of personal data with their kind.

    Positions count code points and end before ``end``. E-mail and network
    addresses, payment cards and international phone numbers stand by
    themselves; account numbers, identity numbers and local phone numbers are
    added where they overlap none of those. A null or empty text has none.
    """
    kinds = proposals(F.col("_text"))
    spans = docs.withColumn("_text", X.text_or_empty(text_col)).withColumns(
        {f"_{k}": X.labelled(v, k, i) for i, (k, v) in enumerate(kinds.items())}).drop("_text")
    sure = F.concat(*[F.col(f"_{k}") for k in KINDS[:4]])
    more = F.concat(*[F.col(f"_{k}") for k in KINDS[4:]])
    return (spans.withColumn("_sure", sure).withColumn("_more", more)
            .withColumn("found", F.concat("_sure", F.filter("_more", lambda s: ~X.overlaps(s, F.col("_sure")))))
            .drop("_sure", "_more", *[f"_{k}" for k in KINDS]))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the personal data of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "found")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["rank"] < 4)
    return found.select("doc_id", *[count(k) for k in KINDS[:4]],
                        F.sha2(X.span_list(base).cast("binary"), 256).alias("base_sha256"),
                        X.span_list(F.col("found")).alias("spans"))
