"""Quality rules on words and lines, with line frequencies across documents.

Lines that many different texts of one host share, such as notices and menus, are no
content of their own. A document that little else remains of is rejected, as are documents
that are too short or repeat themselves. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.llm.key_joins import join_keys

WHITE = " \t\n\x0b\f\r"
SPACES = "[ \\x09-\\x0D]+"


def word_list(text: Column) -> Column:
    """Words of a text between ASCII white space; none for an empty text."""
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def with_repeated_words(rows: DataFrame, words: str, name: str) -> DataFrame:
    """Adds the number of words inside 3-word windows that occur twice or more in the array `words`.

    Each window's hash and position share one number; sorted, equal windows are neighbours. Where the
    hashes of two neighbours agree, their words are compared.
    """
    n = F.size(words)
    place_bits = F.ceil(F.log2(n + 1)).cast("int")

    def keyed(i: Column) -> Column:
        own = F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return F.call_function("shiftleft", own, F.col("_bits")).bitwiseOR(i.cast("long"))

    def place(x: Column) -> Column:
        return x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1).cast("int")

    def agrees(windows: str, x: Column, i: Column) -> Column:
        return F.coalesce(F.call_function("shiftright", x.bitwiseXOR(F.get(windows, i)), F.col("_bits")) == 0, F.lit(False))

    def equal(x: Column, i: Column) -> Column:
        other = F.get("_near", i)
        pairs = [F.get(words, place(x) + k) == F.get(words, place(other) + k) for k in range(3)]
        return agrees("_near", x, i) & F.coalesce(pairs[0] & pairs[1] & pairs[2], F.lit(False))

    none = F.array().cast("array<long>")
    marked = rows.withColumn("_bits", place_bits).withColumn(
        "_windows", F.when(n < 3, none).otherwise(F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), keyed)))
    )
    near = F.filter("_windows", lambda x, i: agrees("_windows", x, i + 1) | agrees("_windows", x, i - 1))
    marked = marked.withColumn("_near", near)
    repeated = F.filter("_near", lambda x, i: equal(x, i + 1) | equal(x, i - 1))
    marked = marked.withColumn("_places", F.sort_array(F.transform(repeated, place)))
    covered = F.transform("_places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_places", i + 1) - p, F.lit(3))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return marked.withColumn(name, total).drop("_bits", "_windows", "_near", "_places")


def common_lines(lines: DataFrame, max_documents: float, keep_first: bool) -> DataFrame:
    """The rows of `lines` whose line stands in more than `max_documents` different texts.

    With `keep_first`, one text keeps a common line: the one whose content hash is least. It is the same
    text for all lines that it shares with its near copies.
    """
    by_text = lines.select("line", "content").distinct()
    spread = by_text.groupBy("line").agg(F.count(F.lit(1)).alias("texts"), F.min("content").alias("first"))
    common = spread.where(F.col("texts") > max_documents).select("line", "first").checkpoint()
    found = join_keys(lines, common, "line", "inner")
    return (found.where("content <> first") if keep_first else found).drop("first")


def judge_documents(
    documents: DataFrame,
    max_documents: int = 50,
    min_own_share: float = 0.5,
    keep_first: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Word and line figures of every document and whether it is kept.

    Returns id, n_words, word_chars, n_symbols (of #*$%&|<>), n_dup_lines, n_repeat_words,
    own_words (words outside common lines), base_failed (under 50 words, or more than half of
    them in repeated 3-word windows) and kept, one row per input row. A common line, of any
    length, stands, up to case, digits and punctuation, in more than `max_documents` different texts of
    one host. Exact copies of a text count once, near copies separately: a text with more than
    `max_documents` near copies on its host is made of common lines. With `keep_first`, one text of such
    a group still counts its lines as its own. A document fails with less than
    `min_own_share` of its words outside common lines. A null text has no words, and a null host is a
    host of its own. Other columns are ignored.
    """
    judged = _judge(documents, max_documents, min_own_share, keep_first, id_col, text_col, host_col)
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    return judged.select("*", copy).drop("key", "copies", "cut", "copy").withColumnRenamed("id", id_col)


def good_documents(
    documents: DataFrame,
    max_documents: int = 50,
    min_own_share: float = 0.5,
    keep_first: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """The documents that `judge_documents` keeps, with all their columns; common lines are cut from the texts.

    Repeated rows are kept as often as they occur. Null, empty and short texts fail. By default, one text
    keeps the lines of a large group of near copies, so that the group isn't lost.
    """
    kept = _judge(documents, max_documents, min_own_share, keep_first, id_col, text_col, host_col).where("kept")
    # The rows travel as one value, so that their names can't clash.
    rows = documents.select(_row_key(id_col, text_col, host_col).alias("key"), F.struct("*").alias("row"))
    found = join_keys(rows, kept.select("key", "cut").checkpoint(), "key", "inner")
    text, host = F.col("row").getField(text_col), F.col("row").getField(host_col)
    own = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("cut", _line_key(_host(host), line)))
    cleaned = F.when(F.col("cut").isNull(), text).otherwise(F.array_join(own, "\n"))
    return found.select(*[cleaned.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in documents.columns])


def _host(host: Column) -> Column:
    return F.coalesce(host.cast("string"), F.lit(""))


def _line_key(host: Column, line: Column) -> Column:
    """Equal for lines of a host that differ in case, digits and punctuation alone; lines of nothing else count as they are."""
    plain = F.btrim(F.regexp_replace(F.lower(line), "[\\s\\p{Punct}\\p{N}]+", " "))
    return F.xxhash64(host, F.when(plain == "", F.btrim(line, F.lit(WHITE))).otherwise(plain))


def _row_key(id_col: str, text_col: str, host_col: str) -> Column:
    """Equal for repeated rows alone, so that rows with one id but different texts stay apart."""
    return F.xxhash64(F.col(id_col), F.col(host_col), F.coalesce(F.col(text_col), F.lit("")))


def _judge(
    documents: DataFrame,
    max_documents: float,
    min_own_share: float,
    keep_first: bool,
    id_col: str,
    text_col: str,
    host_col: str,
) -> DataFrame:
    """Figures and verdict once per distinct row, with its key and number of copies."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(
        _row_key(id_col, text_col, host_col).alias("key"),
        F.col(id_col).cast("long").alias("id"),
        _host(F.col(host_col)).alias("host"),
        text.alias("text"),
        F.xxhash64(text).alias("content"),
    )
    lines = (
        rows.select("key", "host", "content", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .where(F.col("line").rlike("[^ \\x09-\\x0D]"))
        .select("key", "content", F.size(word_list(F.col("line"))).alias("words"), _line_key(F.col("host"), F.col("line")).alias("line"))
    )
    common = common_lines(lines, max_documents, keep_first)
    removed = common.groupBy("key").agg(F.sum("words").alias("common_words"), F.collect_set("line").alias("cut"))
    own_lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\x09-\\x0D]"))
    figures = with_repeated_words(rows.withColumn("words", word_list(F.col("text"))), "words", "n_repeat_words").select(
        "key",
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(own_lines) - F.size(F.array_distinct(own_lines))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
    )
    # Aggregated figures keep later filters from being pushed down, where they'd compute the windows anew.
    highest = [F.max(c).alias(c) for c in figures.columns[1:]]
    copies = figures.groupBy("key").agg(*highest, F.count(F.lit(1)).alias("copies"))
    judged = copies.join(removed, "key", "left").withColumn(
        "own_words", F.col("n_words") - F.coalesce(F.col("common_words") / F.col("copies"), F.lit(0)).cast("long")
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "key",
        *figures.columns[1:],
        "own_words",
        failed.alias("base_failed"),
        (~failed & (F.col("own_words") >= min_own_share * F.col("n_words"))).alias("kept"),
        "copies",
        "cut",
    )
