"""Rule-based quality filter: a table of thresholds compiled into Spark expressions, without user functions.

Words are runs of characters other than space, tab, newline, vertical tab, form
feed and carriage return. A null text has no words, so it fails the length rule
like an empty one. Every row is judged on its own: repeated rows get the same
verdict, and extra columns play no part, except ``lang``: a rule made for certain
languages passes over texts labelled with another one. Texts without a label are
judged by all rules, so unlabelled texts in languages without stop words here fail.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"
SYMBOL_CLASS = r"[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the of and to in is that it for with as was on are be by this "
              "der die das und ist in den von zu mit sich des auf für im dem nicht ein eine "
              "le la les de des et en un une du que est pour dans qui "
              "el los las del y que en un una por con se no es").split()
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
UNLABELLED = ("", "und")

REPEAT_WINDOW = 3
SHORTEST = 50
REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """A measure and the range in which a document passes, for texts in ``languages`` or in all."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    languages: tuple[str, ...] = ()

    def passes(self) -> Column:
        value = F.expr(self.measure)
        tests = [value >= self.least] * (self.least is not None) + [value <= self.most] * (self.most is not None)
        return F.coalesce(tests[0] if len(tests) == 1 else tests[0] & tests[1], F.lit(False))


RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", 2, 12),
    Rule("symbols", "try_divide(n_symbols, n_words)", most=0.1),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", most=0.4),
    Rule("stop_words", "try_divide(n_stop_words, n_words)", least=0.06, languages=STOP_WORD_LANGUAGES),
)


def _repeated_words() -> Column:
    """Words covered by windows that occur at least twice, from ``windows``: window names with positions, sorted."""
    following = F.slice("windows", 2, F.greatest(F.size("windows"), F.lit(1)))
    equal = F.zip_with("windows", following, lambda x, y: F.when(x["name"] == y["name"], F.array(x["at"], y["at"])))
    repeated = F.array_distinct(F.flatten(F.filter(equal, lambda x: x.isNotNull())))
    start = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(-REPEAT_WINDOW).alias("last"))
    return F.aggregate(
        F.sort_array(repeated), start,
        lambda a, at: F.struct((a["total"] + F.least(F.lit(REPEAT_WINDOW), at - a["last"])).alias("total"), at.alias("last")),
        lambda a: a["total"])


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules refer to."""
    column = F.coalesce(F.col(text), F.lit(""))
    worded = docs.withColumn("_words", F.split(F.btrim(column, F.lit(SPACE)), f"{SPACE_CLASS}+")).withColumn(
        "_words", F.when(F.get("_words", F.lit(0)) == "", F.array().cast("array<string>")).otherwise(F.col("_words"))).withColumn(
        "_lines", F.filter(F.split(column, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != ""))
    windows = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - (REPEAT_WINDOW - 1), F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, *[F.get("_words", i + k) for k in range(1, REPEAT_WINDOW)]).alias("name"), i.alias("at")))
    spelled = sorted({v for w in STOP_WORDS for v in (w, w.capitalize(), w.upper())})
    # The row number, always 0 or more, keeps the optimizer from moving conditions on the measures below them, where they
    # would be computed again for every word.
    repeated = F.when(F.monotonically_increasing_id() >= 0, _repeated_words())
    return worded.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count(column, F.lit(SYMBOL_CLASS)).cast("bigint").alias("n_symbols"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.size(F.filter("_words", lambda w: w.isin(spelled))).cast("bigint").alias("n_stop_words"),
        F.sort_array(windows).alias("windows"),
    ).withColumn("n_repeat_words", repeated).drop("windows")


def judge(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``base_failed`` (too short or mostly repetition), ``failed_rules`` and ``kept``."""
    base = (F.col("n_words") < SHORTEST) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    label = F.coalesce(F.substring_index(F.lower("lang"), "-", 1), F.lit("")) if "lang" in measured.columns else F.lit("")
    failed = F.filter(F.array(*[F.when(~r.passes() & (label.isin(*r.languages, *UNLABELLED) if r.languages else F.lit(True)), F.lit(r.name)) for r in rules]),
                      lambda x: x.isNotNull())
    return measured.withColumns({"base_failed": base, "failed_rules": failed}).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` without the documents that fail a rule; the columns stay as they are."""
    judged = judge(measure_texts(docs.select(F.struct("*").alias("row"), "text", *[c for c in docs.columns if c == "lang"])), rules)
    return judged.where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    return judge(measure_texts(docs)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "n_lines", "n_stop_words", "failed_rules")
