"""Matching and ranking by the words of titles and authors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlens.functions.text import trim_ws, words
from offerlens.operators.catalog import latest_books, new_and_available
from offerlens.operators.feeds import BASE_STORE, ok_offers
from offerlens.operators.search import BROADCAST_LIMIT
from offerlens.plans.offers import OK_OFFERS_SQL
from offerlens.session import materialize
from offerlens.sources.tables import read_table


MARKS = 8  # numbers of 64 bits, a power of two: fewer tell long texts apart less well


def _title_and_author():
    return F.concat_ws(" ", "title", "author")


def pairs_of(column: str) -> Column:
    """Every two items of an array column, in their order."""
    return F.flatten(F.transform(column, lambda x, i: F.transform(
        F.slice(column, i + 2, F.size(column)), lambda y: F.array(x, y))))


# ------------------------------------------------------------ similar texts


def keys_of(items: Column, n: int) -> Column:
    """A number for every ``n`` items of an array of numbers, in their order."""
    none = F.array().cast("array<bigint>")

    def add(keys: Column, x: Column) -> Column:
        """The keys of 1 to ``n`` items, with those that end in ``x``."""
        longer = [F.concat(keys[f"of{i}"], F.transform(keys[f"of{i - 1}"], lambda y: F.xxhash64(y, x))) for i in range(2, n + 1)]
        return F.struct(*[k.alias(f"of{i}") for i, k in enumerate([F.concat(keys["of1"], F.array(x)), *longer], 1)])

    return F.aggregate(items, F.struct(*[none.alias(f"of{i}") for i in range(1, n + 1)]), add, lambda keys: keys[f"of{n}"])


def meeting_keys(sets: DataFrame, name: str, counts: DataFrame, least: float) -> DataFrame:
    """The keys that a set shares with every set of which it is ``least`` similar, in rows of ``name``, ``size``, ``marks`` and ``key``.

    A key stands for up to three words.  ``counts`` has the number ``n`` of sets that
    hold a ``word``.  ``marks`` are numbers with a bit for each word, so bits that
    differ between two sets are words that only one of them has."""
    held = sets.select(name, F.size("words").alias("size"), F.explode("words").alias("word")).join(counts, "word").select(
        name, "size", "n", F.xxhash64("word").alias("w"))
    marks = [F.expr(f"bit_or(if(shiftright(w, 6) & {MARKS - 1} = {i}, shiftleft(1L, int(w & 63)), 0L))") for i in range(MARKS)]
    ranked = held.groupBy(name, "size").agg(F.array_sort(F.collect_list(F.struct("n", "w")))["w"].alias("ranked"), F.array(*marks).alias("marks"))
    shared = lambda size: F.ceil(size * least - 1e-9).cast("int")
    # The larger set of a pair says how many words make a key: long texts have too many threes.
    words_of_key = lambda size: F.when(size > 100, 1).when(size > 20, 2).otherwise(F.least(F.lit(3), shared(size)))
    size = F.col("size")
    larger = F.sequence(size, F.floor(size / least + 1e-9).cast("int"))
    # Two sets share so many words that some are among the rarest of each.
    rarest = lambda n: F.slice("ranked", F.lit(1), F.greatest(F.lit(0), F.size("ranked") - shared(size) + n))
    keys = [F.when(F.exists(larger, lambda x: words_of_key(x) == n), keys_of(rarest(n), n)).otherwise(F.array().cast("array<bigint>")) for n in (1, 2, 3)]
    return ranked.select(name, "size", "marks", F.explode(F.concat(*keys)).alias("key"))


def similar_sets(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """The most similar right set of every left set, if it reaches ``least``.

    ``left`` has distinct ``words``; ``right`` has distinct ``words``, each with its own
    ``id``.  Similarity is the number of shared words over the number in either
    set; ties go to the lowest id.  Returns ``words``, ``id`` and ``similarity``.

    Two sets that similar share several of the rarest words of each.  So the sets
    meet on up to three words together: even where all texts are made of the same
    few words, and each word is in many of them, few others meet.
    """
    # Equal sets first: nothing is more similar.
    same = left.join(right, "words").select("words", "id", F.lit(1.0).alias("similarity"))
    rest = materialize(left.join(right, "words", "left_anti").withColumn("no", F.monotonically_increasing_id()), "other_sets")
    counts = materialize(right.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")), "word_counts")
    asked, held = meeting_keys(rest, "no", counts, least).alias("a"), meeting_keys(right, "id", counts, least).alias("h")
    differing = F.greatest(F.abs(F.col("a.size") - F.col("h.size")), sum(
        F.bit_count(F.col("a.marks")[i].bitwiseXOR(F.col("h.marks")[i])) for i in range(MARKS)))
    allowed = (F.col("a.size") + F.col("h.size")) * ((1 - least) / (1 + least)) + 1e-9
    # Spark's size estimate leaves out that a set has many keys: they must not be taken for small.
    met = asked.join(held.hint("merge"), (F.col("a.key") == F.col("h.key")) & (differing <= allowed)).select("no", "id").distinct()
    shared = F.size(F.array_intersect("words", "others"))
    pairs = met.join(rest, "no").join(right.withColumnRenamed("words", "others"), "id").select(
        "words", "id", (shared / (F.size("words") + F.size("others") - shared)).alias("similarity"))
    best = pairs.where(F.col("similarity") >= least).groupBy("words").agg(
        F.min(F.struct((-F.col("similarity")).alias("far"), "id")).alias("best"))
    return same.unionByName(best.select("words", "best.id", (-F.col("best.far")).alias("similarity")))


def match_offers_by_text(spark: SparkSession, data_dir: str, least: float = 0.7) -> DataFrame:
    """Match other stores' offers to catalog books by title and author alone.

    One row per store, title and author, with the most similar book if it shares
    at least ``least`` of their words.  Case, punctuation and word order don't
    matter; texts without words match nothing."""
    lines = ok_offers(read_table(spark, data_dir, "offer_lines")).where(F.col("store") != BASE_STORE)
    texts = lines.groupBy("store", "title", "author").agg(F.count("*").alias("n_lines"))
    found = F.array_sort(F.array_distinct(words(_title_and_author())))
    texts = materialize(texts.withColumn("words", found), "offer_words")
    books = latest_books(read_table(spark, data_dir, "books")).withColumn("words", found)
    books = materialize(books.where(F.size("words") > 0).groupBy("words").agg(F.min("asin").alias("id")), "book_words")
    asked = texts.select("words").where(F.size("words") > 0).distinct()
    return texts.join(similar_sets(asked, books, least), "words", "left").select(
        "store", "title", "author", F.col("id").alias("asin"), "similarity", "n_lines")


# ---------------------------------------------------------------- relevance


def best_of_few_words(weights: DataFrame, word_sets: DataFrame, k: int) -> DataFrame:
    """(asked, asin, score) with the ``k`` best books, and few others, for every set ``asked`` of one or two words.

    A book among the best for a set is among the best for those of its words that the
    book has.  So each word and each pair that is asked for keeps ``k`` books, found
    in one pass over the books, and a set looks at no more than three such lists.
    Another book's score may lack a word, but then ``k`` better ones are there."""
    pairs = word_sets.where(F.size("asked") == 2)
    words_of = lambda sets: sets.select(F.explode("asked").alias("word")).distinct()
    alone = weights.join(words_of(word_sets), "word", "left_semi").select(F.array("word").alias("part"), "asin", F.round("weight", 6).alias("score"))
    of_book = weights.join(words_of(pairs), "word", "left_semi").groupBy("asin").agg(
        F.array_sort(F.collect_list(F.struct("word", "weight"))).alias("held"))
    both = of_book.select("asin", F.explode(pairs_of("held")).alias("two")).select(
        F.col("two.word").alias("part"), "asin", F.round(F.col("two")[0]["weight"] + F.col("two")[1]["weight"], 6).alias("score"))
    # Spark's size estimate leaves out that a book has many pairs: they must not be taken for small.
    how = "broadcast" if pairs.count() <= BROADCAST_LIMIT else "merge"
    both = both.join(pairs.select(F.col("asked").alias("part")).hint(how), "part", "left_semi")
    by_score = Window.partitionBy("part").orderBy(F.desc("score"), "asin")
    best = alone.unionByName(both).withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k)
    parts = F.array_distinct(F.concat(F.transform("asked", lambda x: F.array(x)), F.array("asked")))
    return word_sets.select("asked", F.explode(parts).alias("part")).join(best, "part").groupBy("asked", "asin").agg(
        F.max("score").alias("score"))


def rank_catalog_hits(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most relevant new and available books for every distinct keyword search.

    A book's relevance is the sum of its weights for the words of the search:
    rare words weigh more, and so do words that fill much of a short text.

    Searches of one or two words take the best books of each word and of both
    together (``best_of_few_words``).  For longer ones, the k-th best weight of a
    single word is a relevance that k books reach.  A book that does too has some
    word whose weight, with the greatest weights of the other words, gets there; only
    such books are scored, so a common word beside a rarer one brings in no books of
    its own.
    """
    catalog = latest_books(read_table(spark, data_dir, "books")).join(
        new_and_available(read_table(spark, data_dir, "offer_summaries")), "asin", "left_semi")
    catalog = materialize(catalog.select("asin", "title", "author", words(_title_and_author()).alias("words")), "catalog_words")
    n_books, mean = catalog.agg(F.count("*"), F.avg(F.size("words"))).first()
    postings = catalog.select("asin", F.size("words").alias("length"), F.explode("words").alias("word")).groupBy(
        "asin", "length", "word").agg(F.count("*").alias("f"))
    held = postings.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (F.lit(n_books) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    fill = 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("length") / F.lit(mean or 1.0))
    weights = materialize(postings.join(held, "word").select("word", "asin", (rarity * fill).alias("weight")), "word_weights")

    by_weight = Window.partitionBy("word").orderBy(F.desc("weight"))
    top = weights.withColumn("place", F.row_number().over(by_weight)).where(F.col("place") <= k).groupBy("word").agg(
        F.max("weight").alias("most"), F.min(F.when(F.col("place") == k, F.col("weight"))).alias("kth"))
    searches = read_table(spark, data_dir, "search_requests").where(F.col("mode") == "keywords").select(
        trim_ws(F.col("term")).alias("term")).distinct().select("term", F.array_sort(F.array_distinct(words(F.col("term")))).alias("asked"))
    searches = materialize(searches.where(F.size("asked") > 0), "keyword_searches")
    # Searches with the same words have the same answer.
    every_set = searches.select("asked").distinct()
    word_sets = every_set.where(F.size("asked") > 2)
    one = Window.partitionBy("asked")
    asked = word_sets.select("asked", F.explode("asked").alias("word")).join(top, "word").select(
        "asked", "word", "most", F.coalesce(F.max("kth").over(one), F.lit(0.0)).alias("reached"), F.sum("most").over(one).alias("all"))
    # Words that even together stay below what is reached bring in no books (scores are compared to six decimals).
    lesser = F.sum("most").over(one.orderBy("most", "word"))
    asked = asked.withColumn("lesser", lesser).where(F.col("lesser") >= F.col("reached") - 1e-5)
    needed = F.col("reached") - (F.col("all") - F.col("most")) - 1e-5
    found = asked.select("asked", "word", needed.alias("needed")).join(weights, "word").where(
        F.col("weight") >= F.col("needed")).select("asked", "asin").distinct()
    scores = found.select("asked", "asin", F.explode("asked").alias("word")).join(weights, ["word", "asin"]).groupBy(
        "asked", "asin").agg(F.round(F.sum("weight"), 6).alias("score"))
    scores = scores.unionByName(best_of_few_words(weights, every_set.where(F.size("asked") <= 2), k))
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "asin")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(catalog.drop("words"), "asin").join(searches, "asked").select(
        "term", "rank", "asin", "title", "author", "score")


# ------------------------------------------------------------ DuckDB statements
# Plain statements of the results above, comparing everything with everything: a check on small tables.

_WORDS_SQL = "regexp_extract_all(lower(nfc_normalize(concat_ws(' ', title, author))), '[\\p{L}\\p{M}\\p{N}]+')"
_LATEST_SQL = "(SELECT DISTINCT ON (asin) * FROM books ORDER BY asin, fetched_at DESC)"

MATCH_OFFERS_BY_TEXT_SQL = f"""
WITH {OK_OFFERS_SQL},
t AS (SELECT store, title, author, count(*) AS n_lines, any_value(list_distinct({_WORDS_SQL})) AS w
      FROM ok_offers WHERE store <> 'amazon' GROUP BY store, title, author),
b AS (SELECT min(asin) AS asin, list_sort(list_distinct({_WORDS_SQL})) AS w FROM {_LATEST_SQL} GROUP BY 2),
s AS (SELECT DISTINCT list_sort(w) AS w FROM t),
p AS (SELECT s.w, b.asin, len(list_intersect(s.w, b.w)) AS n, len(s.w) + len(b.w) AS sizes FROM s, b
      WHERE len(b.w) BETWEEN 0.69 * len(s.w) AND 1.43 * len(s.w)),
best AS (SELECT DISTINCT ON (w) w, asin, n / (sizes - n) AS similarity FROM p WHERE n > 0 AND n / (sizes - n) >= 0.7
         ORDER BY w, similarity DESC, asin)
SELECT store, title, author, asin, similarity, n_lines FROM t LEFT JOIN best ON list_sort(t.w) = best.w
"""

RANK_CATALOG_HITS_SQL = f"""
WITH c AS (SELECT asin, title, author, {_WORDS_SQL} AS w FROM {_LATEST_SQL} WHERE asin IN (
             SELECT asin FROM offer_summaries WHERE lower(trim(item_condition)) = 'new' AND available)),
total AS (SELECT count(*) AS books, avg(len(w)) AS mean FROM c),
f AS (SELECT asin, len(w) AS length, unnest(w) AS word FROM c),
g AS (SELECT asin, word, any_value(length) AS length, count(*) AS f FROM f GROUP BY asin, word),
n AS (SELECT word, count(*) AS n FROM g GROUP BY word),
t AS (SELECT DISTINCT regexp_replace(term, '^\\s+|\\s+$', '', 'g') AS term FROM search_requests WHERE mode = 'keywords' AND term IS NOT NULL),
a AS (SELECT DISTINCT term, unnest(regexp_extract_all(lower(nfc_normalize(term)), '[\\p{{L}}\\p{{M}}\\p{{N}}]+')) AS word FROM t),
s AS (SELECT term, asin, round(sum(ln(1 + (books - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)), 6) AS score
      FROM a JOIN g USING (word) JOIN n USING (word), total GROUP BY term, asin),
r AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY score DESC, asin) AS rank FROM s)
SELECT term, rank, asin, title, author, score FROM r JOIN c USING (asin) WHERE rank <= 10
"""
