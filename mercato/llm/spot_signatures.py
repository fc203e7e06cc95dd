"""Document fingerprints from spot signatures.

A spot is a common word and the chain of content words right after it. Common words
are spread evenly over running text and rare in menus and boilerplate, so the set of
a document's spots follows its prose. Two sets are compared by their Jaccard
likeness; sets whose lengths differ too much for a wanted likeness are never compared.
All work is done by Spark's own expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.storage import stored

# Common words of English, German, French and Spanish.
COMMON_WORDS = """
    a an and are as at be by for from in is it of on or that the this to was were with
    als auf aus das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au ce dans de des du en est et il la le les par pas plus pour que qui sur un une
    con de del el en es la las los no para por que se su un una y
""".split()


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def spots(text: Column, chain: int = 2, common_words: list[str] = COMMON_WORDS) -> Column:
    """Sorted set of a text's spots, as hashes.

    Each content word right after a common word opens a chain of ``chain`` content words;
    common words between them are passed over. The start of a text, line or sentence
    counts as a common word, so that texts without any have spots too. A text with fewer
    content words than a chain has one spot, all its letters; a text without letters or
    null has none.
    """
    lower = F.lower(F.coalesce(text, F.lit("")))
    tokens = F.regexp_extract_all(lower, F.lit(r"\p{L}++|[.!?|\n]"), F.lit(0))
    anchor = F.lit(0)
    codes = F.transform(tokens, lambda w: F.when(w.isin(*sorted(set(common_words)), *".!?|\n"), anchor).otherwise(F.hash(w)))
    # Content words as twice their hash, plus one where a chain opens.
    def marked(code: Column, before: Column) -> Column:
        return F.when(code != anchor, code.cast("long") * 2 + (before == anchor).cast("int"))

    content = let(codes, lambda c: F.array_compact(F.zip_with(c, F.concat(F.array(anchor), c), marked)))

    def chains(words: Column) -> Column:
        def chain_at(word: Column, i: Column) -> Column:
            whole = F.hash(F.transform(F.slice(words, i + 1, F.lit(chain)), lambda w: F.shiftright(w, 1)))
            return F.when((word % 2 != 0) & (i + chain <= F.size(words)), whole)

        return F.array_compact(F.transform(words, chain_at))

    letters = F.regexp_replace(lower, r"[^\p{L}]+", "")
    short = F.when(letters != "", F.array(F.hash(letters))).otherwise(F.array().cast("array<int>"))
    return F.sort_array(F.array_distinct(let(let(content, chains), lambda c: F.when(F.size(c) > 0, c).otherwise(short))))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard likeness of two spot sets; 0 without comparing them if their lengths
    alone keep it under ``least``. Two empty sets are alike."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (
        F.when(large == 0, 1.0)
        .when((small == 0) | (small < least * large), 0.0)
        .otherwise(common / (F.size(a) + F.size(b) - common))
    )


def fingerprint(spot_set: Column) -> Column:
    """A spot set as text: eight hexadecimal digits for each spot."""
    return F.array_join(F.transform(spot_set, lambda s: F.lpad(F.right(F.hex(s), F.lit(8)), 8, "0")), "")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Pairs of different fingerprints with a likeness of at least ``least``, and members.

    Returns (pairs, members): pairs a, b, likeness between the smallest ids of equal
    fingerprints, and the ``id_col`` and class_id of every row. Sets are partitioned by
    length; each is indexed by its rarest spots only, as many as a similar set cannot
    all lack, and meets only sets of its own or the neighbouring length range.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), spots(F.col(text_col)).alias("spots")), "spots")
    classes = stored(rows.groupBy("spots").agg(F.min("id").alias("class_id")), "spot-classes")
    sets = classes.where(F.size("spots") > 0).withColumn("length", F.size("spots"))
    single = sets.select("class_id", "length", F.explode("spots").alias("spot"))
    common = single.groupBy("spot").agg(F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("class_id").orderBy("n", "spot"))
    rarest = single.join(common, "spot").withColumn("rank", rank)
    rarest = rarest.where(F.col("rank") <= F.col("length") - F.ceil(F.col("length") * least - 1e-9) + 1)
    band = F.floor(F.log(F.col("length").cast("double")) / math.log(1 / least)).cast("int")
    left = rarest.select(F.col("class_id").alias("a"), F.col("length").alias("a_length"), "spot", band.alias("band"))
    right = rarest.select(
        F.col("class_id").alias("b"), F.col("length").alias("b_length"), "spot", F.explode(F.array(band - 1, band, band + 1)).alias("band")
    )
    near = (F.col("a") < F.col("b")) & (F.least("a_length", "b_length") >= least * F.greatest("a_length", "b_length"))
    pairs = left.join(right, ["spot", "band"]).where(near).select("a", "b").distinct()
    a = classes.select(F.col("class_id").alias("a"), F.col("spots").alias("a_spots"))
    b = classes.select(F.col("class_id").alias("b"), F.col("spots").alias("b_spots"))
    compared = pairs.join(a, "a").join(b, "b").select("a", "b", likeness(F.col("a_spots"), F.col("b_spots"), least).alias("likeness"))
    members = rows.join(classes, "spots").select(F.col("id").alias(id_col), "class_id")
    return compared.where(F.col("likeness") >= least), members
