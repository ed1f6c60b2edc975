"""Find personal data in texts, and the words that give it away.

Fixed patterns find mail and network addresses, card and phone numbers. Masking
these is not enough if the words around them still tell whose they are. So the corpus
is asked how much a word reveals: if a number often stands near a word that is rare
elsewhere, someone who reads the word learns most of what the number would have told.
The measure is pointwise mutual information, as a share of the information in the
protected value itself. Words above a threshold are personal data too, in every text
that holds the value.

Everything runs as Spark expressions, joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.order import settled

#: Per kind of protected value: its pattern, which matches count, and what makes two of them the same.
# Look-behinds let a match start only where a run of its characters starts (or the last
# match ended), and possessive repeats never step back, so long runs take linear time.
BASE_KINDS: dict[str, tuple[str, Callable[[Column], Column], Callable[[Column], Column]]] = {
    "email": (
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True),
        F.lower,
    ),
    "ip": (
        r"(?=[0-9])(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda found: found.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)(?:\.|\z)){4}"),
        lambda found: found,
    ),
    "card": (
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        lambda found: F.length(_digits(found)).between(13, 19) & F.call_function("luhn_check", _digits(found)),
        lambda found: _digits(found),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: F.length(_digits(found)).between(9, 15),
        lambda found: _digits(found),
    ),
}
KINDS = (*BASE_KINDS, "term")
WORD = r"\p{L}[\p{L}\p{M}]++"  # two letters at least
NEARBY = 200  # characters before and after a value in which words count as near
LEAST_CONTEXTS = 3  # different surroundings in which a value and a word must meet
REVEALING = 0.5  # share of a value's information from which on a word counts as personal
TOTALS_AT_ONCE = 1000


def _digits(text: Column) -> Column:
    return F.translate(text, "+-(). ", "")


def running_totals(numbers: Column) -> Column:
    """The sums of an array of numbers up to each of them.

    Spark copies an array to extend it, so sums are gathered in short blocks, which keeps
    texts with very many matches from taking quadratic time.
    """
    none = F.array().cast("array<bigint>")

    def state(total: Column, sums: Column) -> Column:
        return F.struct(total.cast("bigint").alias("total"), sums.alias("sums"))

    def sums_of(block: Column, before: Column) -> Column:
        add = lambda held, n: state(held["total"] + n, F.array_append(held["sums"], held["total"] + n))
        return F.aggregate(block, state(before, none), add, lambda held: held["sums"])

    def add_block(held: Column, block: Column) -> Column:
        total = F.aggregate(block, held["total"], lambda total, n: total + n)
        return state(total, F.array_append(held["sums"], sums_of(block, held["total"])))

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(TOTALS_AT_ONCE))
    blocks = F.transform(starts, lambda at: F.slice(numbers, at, TOTALS_AT_ONCE))
    no_blocks = F.array().cast("array<array<bigint>>")
    return F.aggregate(blocks, state(F.lit(0), no_blocks), add_block, lambda held: F.flatten(held["sums"]))


def _matches(text: Column | str, pattern: Column) -> Column:
    return F.regexp_extract_all(text, pattern, F.lit(0))


def _located(found: Column, gaps: Column) -> Column:
    """Matches with their places and surroundings: (match, end, text before, text after).

    ``gaps`` is the text split at the matches, so it has one element more.
    """
    lengths = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda a, b: (F.length(a) + F.length(b)).cast("bigint"))
    parts = F.arrays_zip(found, running_totals(lengths), F.slice(gaps, 1, F.size(found)), F.slice(gaps, 2, F.size(found)))
    return parts.cast("array<struct<match:string,end:int,before:string,after:string>>")


def _span(kind: str, match: Column) -> list[Column]:
    start = match["end"] - F.length(match["match"])
    return [F.lit(kind).alias("kind"), start.alias("start"), match["end"].alias("end")]


def _nearby(before: Column, after: Column) -> Column:
    """The last words before a value and the first ones after it, without those cut in two and without mail addresses."""
    left = F.when(F.length(before) > NEARBY, F.regexp_replace(F.right(before, F.lit(NEARBY)), r"^\S*+", "")).otherwise(before)
    right = F.when(F.length(after) > NEARBY, F.regexp_replace(F.left(after, F.lit(NEARBY)), r"(?<!\S)\S*+\z", "")).otherwise(after)
    return F.regexp_replace(F.concat_ws(" ", left, right), BASE_KINDS["email"][0], " ")


def _protected_values(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` as ``doc``, with the text (null: empty) and its ``values``: kind, start, end, value, near."""
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    found = {kind: _matches("text", F.lit(pattern)) for kind, (pattern, _, _) in BASE_KINDS.items()}
    found["email"] = F.when(F.contains(F.col("text"), F.lit("@")), found["email"])  # its pattern is slow, and most texts have none
    rows = rows.withColumns(found)
    values = []
    for kind, (pattern, counts, same) in BASE_KINDS.items():
        matches = F.filter(_located(F.col(kind), F.split("text", pattern, -1)), lambda match: counts(match["match"]))
        about = lambda match: [
            F.concat(F.lit(f"{kind} "), same(match["match"])).alias("value"),
            _nearby(match["before"], match["after"]).alias("near"),
        ]
        found = F.transform(matches, lambda match: F.struct(*_span(kind, match), *about(match)))
        values.append(F.when(F.size(kind) > 0, found))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,near:string>>")
    return rows.select("doc", "text", F.concat(*[F.coalesce(found, none) for found in values]).alias("values"))


def revealing_words(docs: DataFrame, near: DataFrame) -> DataFrame:
    """Pairs of a protected value and a word (``value``, ``term``, in small letters) that gives it away.

    ``near`` has a row for each place of a value, with the text around it. Equal
    surroundings, as in copies of a text, are one context only. With N documents, a
    value in a share p of them carries -ln p of information, and a word that stands near
    it more often than elsewhere tells ln(share near it / share of all documents) of that.
    """
    total = docs.count()
    contexts = near.groupBy("value", "near").agg(F.count("*").alias("places"))
    values = contexts.groupBy("value").agg(F.sum("places").alias("value_places"))
    pairs = (
        contexts.withColumn("term", F.explode(F.array_distinct(_matches(F.lower("near"), F.lit(WORD)))))
        .groupBy("value", "term")
        .agg(F.sum("places").alias("places"), F.count("*").alias("contexts"))
        .where(F.col("contexts") >= LEAST_CONTEXTS)
    )
    words = docs.select(F.explode(F.array_distinct(_matches(F.lower("text"), F.lit(WORD)))).alias("term"))
    words = words.groupBy("term").agg(F.count("*").alias("documents"))
    told = F.ln(F.col("places") / F.col("value_places") * total / F.col("documents"))
    known = F.ln(total / F.col("value_places"))
    revealing = (known > 0) & (told >= REVEALING * known)
    return pairs.join(values, "value").join(words, "term").where(revealing).select("value", "term")


def _with_terms(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows without and with protected values, these with ``terms``: the words in them that give a value away."""
    rows = _protected_values(docs)
    marked = settled(rows.where(F.size("values") > 0), "personal-data")
    near = marked.select(F.md5("text").alias("digest"), F.inline("values")).select("digest", "value", "near")
    pairs = near.distinct().select("digest", "value", F.explode(_matches("near", F.lit(WORD))).alias("word"))
    terms = pairs.withColumn("term", F.lower("word")).join(revealing_words(docs, near), ["value", "term"], "left_semi")
    terms = terms.groupBy("digest").agg(F.sort_array(F.collect_set("word")).alias("terms"))
    marked = marked.join(terms, F.md5("text") == F.col("digest"), "left").drop("digest")
    return rows.where(F.size("values") == 0), marked


def _any_of(terms: Column) -> Column:
    return F.concat(F.lit(r"(?<![\p{L}\p{M}])(?:"), F.array_join(terms, "|"), F.lit(r")(?![\p{L}\p{M}])"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal``: the spans (kind, start, end) of personal data in ``text``, by kind and start.

    Places count characters. Null and empty texts have no spans. Equal texts have equal
    spans, also if rows are repeated. A column of the name ``personal`` is replaced.
    """
    docs = docs.drop("personal")
    clean, marked = _with_terms(docs)
    base = F.transform("values", lambda value: F.struct(value["kind"], value["start"], value["end"]))
    base = base.cast("array<struct<kind:string,start:int,end:int>>")
    located = _located(_matches("text", _any_of(F.col("terms"))), F.split("text", _any_of(F.col("terms")), -1))
    terms = F.transform(located, lambda match: F.struct(*_span("term", match)))
    spans = F.when(F.col("terms").isNull(), base).otherwise(F.concat(base, terms))
    parts = [rows.select("doc.*", found.alias("personal")) for rows, found in ((clean, base), (marked, spans))]
    return parts[0].unionByName(parts[1])


def generalise_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, such as ``[EMAIL]``; revealing words are removed.

    Null texts stay null.
    """
    clean, marked = _with_terms(docs)
    text = F.when(F.col("terms").isNull(), F.col("text")).otherwise(F.regexp_replace("text", _any_of(F.col("terms")), ""))
    marked = marked.withColumn("text", text)
    for kind, (pattern, counts, _) in BASE_KINDS.items():
        mask = lambda found: F.when(counts(found), f"[{kind.upper()}]").otherwise(found)
        masked = F.transform(_matches("text", F.lit(pattern)), mask)
        parts = F.zip_with(F.split("text", pattern, -1), masked, lambda gap, mask: F.concat(gap, F.coalesce(mask, F.lit(""))))
        marked = marked.withColumn("text", F.array_join(parts, ""))
    marked = marked.select(F.col("doc").withField("text", F.col("text")).alias("doc"))
    return clean.select("doc.*").unionByName(marked.select("doc.*"))
