"""Personal data in texts and the words that give it away, in Spark functions alone.

Addresses and numbers are found by their form. Around them, the corpus tells which other terms
reveal them: if a term occurs almost only where a certain e-mail address or number occurs,
reading the term is nearly as good as reading the address. Its pointwise mutual information with
the protected value then nears the information of the value itself, and the term is removed too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.columns import free_name, matches, whole_text
from fleetlake.session import materialize


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]+", "")


def passes_luhn(found: Column) -> Column:
    plain = F.reverse(digits(found))
    places = F.transform(F.sequence(F.lit(1), F.length(plain)), lambda i: F.substring(plain, i, 1).cast("int") * (2 - i % 2))
    return F.aggregate(places, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


#: Per kind: the pattern, a cheap test of texts that can match, and the check of a match.
#: Possessive repeats and looking back for the start of a run keep long runs linear.
KINDS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda m: F.lit(True)),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]", lambda m: m.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)(?:\.|$)){4}$")),
    "card": (r"[0-9](?:[ -]?[0-9])++", r"[0-9](?:[ -]?[0-9]){11}", lambda m: F.when(F.length(digits(m)).between(12, 19), passes_luhn(m)).otherwise(False)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", lambda m: F.length(digits(m)).between(9, 15)),
}
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"
LEAST_TEXTS = 3  # different texts in which a term must accompany a value
SALTS = 16  # parts in which the texts of one value are joined
DISCLOSURE = 0.8  # share of a value's information that a term may not reach
TERM = r"\p{L}[\p{L}\p{N}'-]++"


def spans(text: Column, pattern: Column, kind: str, rank: int, valid: Callable[[Column], Column]) -> Column:
    """Start, end and value of every valid match, counted in code points."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.transform(found, lambda m, i: F.struct(m.alias("m"), F.get(gaps, i).alias("before")))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.length(x["m"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), x["m"].alias("value"))
        return F.struct(end.alias("at"), F.when(valid(x["m"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(SPANS)
    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])


def find_values(docs: DataFrame) -> DataFrame:
    """doc_id, version (a hash of the text) and the spans of personal data of every row."""
    rows = docs.select("doc_id", whole_text().alias("whole")).withColumn("version", F.xxhash64("whole"))
    text = F.col("whole")
    by_kind = [F.when(text.rlike(hint), spans(text, F.lit(pattern), kind, rank, valid)).otherwise(F.array().cast(SPANS)) for rank, (kind, (pattern, hint, valid)) in enumerate(KINDS.items())]
    return rows.select("doc_id", "version", F.array_sort(F.concat(*by_kind)).alias("spans"))


def text_terms(text: Column) -> Column:
    """The different terms of a text in lower case, those inside e-mail addresses left out."""
    plain = F.when(text.contains("@"), F.regexp_replace(text, KINDS["email"][0], " ")).otherwise(text)
    return F.array_distinct(matches(F.lower(plain), TERM))


def value_groups(held: DataFrame, least_texts: int) -> DataFrame:
    """Rows (value, owner, mentions) for values in at least ``least_texts`` different texts.

    Values that stand in the same texts, as in a directory, are revealed by the same terms. One of
    them, the owner, stands for all."""
    known = held.groupBy("value").agg(
        F.count("*").alias("mentions"), F.bit_xor("version").alias("texts"), F.bit_xor(F.xxhash64("version")).alias("also_texts")
    ).where(F.col("mentions") >= least_texts)
    alike = ["mentions", "texts", "also_texts"]
    return known.join(known.groupBy(*alike).agg(F.min("value").alias("owner")), alike).select("value", "owner", "mentions")


def texts_by_term(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """Rows (term, texts): the number of different texts in which each term stands.

    ``copies`` (same_version, copies) lists the texts found in several rows. Each copy counts as its
    share of one text, so that texts need not be brought together to count them once."""
    part = 1 / F.coalesce("copies", F.lit(1))
    terms = texts.join(copies, F.col("version") == F.col("same_version"), "left").select(part.alias("part"), F.explode(text_terms(F.col("whole"))).alias("term"))
    return terms.groupBy("term").agg(F.round(F.sum("part")).cast("long").alias("texts"))


def revealing_terms(docs: DataFrame, values: DataFrame, disclosure: float = DISCLOSURE, least_texts: int = LEAST_TEXTS) -> tuple[DataFrame, DataFrame]:
    """Rows (value, owner) and (owner, term): the terms that reveal a protected value, from counts
    over all documents.

    Everything is counted in different texts, so copies of one document do not make the words in
    it suspicious, nor do they hide a term."""
    own = F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))
    held = values.select("version", F.explode(own).alias("value")).groupBy("version", "value").agg(F.count("*").alias("copies"))
    groups = materialize(value_groups(held, least_texts), "protected-values")
    salted = groups.where("value = owner").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    held = held.withColumn("salt", F.pmod("version", F.lit(SALTS)).cast("int")).join(salted, ["value", "salt"])
    held = held.groupBy("version", "copies").agg(F.collect_list(F.struct("owner", "mentions")).alias("held"))
    held = materialize(held.withColumnRenamed("version", "at_version"), "protected-texts")
    if held.isEmpty():
        return groups, held.select(F.lit("").alias("owner"), F.lit("").alias("term"))
    texts = docs.select(whole_text().alias("whole")).withColumn("version", F.xxhash64("whole"))
    # Each copy of a text counts as its share of one text, which needs no search for copies.
    beside = texts.join(held, F.col("version") == F.col("at_version")).select("held", (1 / F.col("copies")).alias("part"), F.explode(text_terms(F.col("whole"))).alias("term"))
    count = F.round(F.sum("part")).cast("long")
    pairs = beside.select("term", "part", F.explode("held").alias("h")).groupBy("h.owner", "h.mentions", "term").agg(count.alias("together")).where(F.col("together") >= least_texts)
    total = F.lit(float(values.select("version").distinct().count()))

    def still_revealing(pairs: DataFrame, seen: DataFrame) -> DataFrame:
        shared = F.log2(total * F.col("together") / (F.greatest("texts", "together") * F.col("mentions")))
        left = pairs.join(seen, "term", "left").where(shared >= disclosure * F.log2(total / F.col("mentions")))
        return materialize(left.drop("texts"), "revealing-pairs")

    # A term in too many of some texts is in too many of all, so the texts that hold any value rule
    # out everyday words first. What is left is counted in all texts.
    pairs = still_revealing(pairs, beside.groupBy("term").agg(count.alias("texts")))
    repeated = values.groupBy(F.col("version").alias("same_version")).agg(F.count("*").alias("copies")).where("copies > 1")
    pairs = still_revealing(pairs, texts_by_term(texts, materialize(repeated, "repeated-texts")))
    return groups, pairs.select("owner", "term")


def terms_by_row(docs: DataFrame, values: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """doc_id, version and a pattern of the revealing terms of each text that has any."""
    groups, terms = revealing_terms(docs, values, disclosure)
    quoted = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:\Q"), F.array_join(F.array_sort(F.collect_set("term")), r"\E|\Q"), F.lit(r"\E)(?![\p{L}\p{N}])"))
    found = values.select("doc_id", "version", F.explode("spans").alias("s")).select("doc_id", "version", F.lower("s.value").alias("value"))
    found = found.join(groups, "value").select("doc_id", "version", "owner").distinct()
    found = found.join(terms, "owner").groupBy("doc_id", "version").agg(quoted.alias("terms"))
    return materialize(found.withColumnsRenamed({"doc_id": "at_doc", "version": "at_version"}), "revealing-terms")


def find_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """doc_id, spans (start, end, kind, value of personal data) and terms (the same for revealing
    terms) of every row, sorted by start. A null text is empty; repeated rows each stay."""
    values = materialize(find_values(docs), "personal-data")
    terms = terms_by_row(docs, values, disclosure)
    texts = docs.select("doc_id", whole_text().alias("whole")).withColumn("version", F.xxhash64("whole"))
    same = lambda frame: frame["doc_id"].eqNullSafe(F.col("at_doc")) & (frame["version"] == F.col("at_version"))
    placed = texts.join(terms, same(texts)).select("at_doc", "at_version", spans(F.col("whole"), F.col("terms"), "term", len(KINDS), lambda m: F.lit(True)).alias("terms"))
    placed = placed.dropDuplicates(["at_doc", "at_version"])
    return values.join(placed, same(values), "left").select("doc_id", "spans", F.coalesce("terms", F.array().cast(SPANS)).alias("terms"))


def sanitise(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``docs`` with personal data in ``text`` generalised to its kind, such as [email], and
    revealing terms removed. Other columns and null texts stay as they are."""
    values = materialize(find_values(docs), "personal-data")
    terms = terms_by_row(docs, values, disclosure)
    columns = docs.columns
    at_doc, at_version, pattern = (free_name(c, columns) for c in ("at_doc", "at_version", "terms"))
    terms = terms.select(F.col("at_doc").alias(at_doc), F.col("at_version").alias(at_version), F.col("terms").alias(pattern))
    docs = docs.join(terms, docs["doc_id"].eqNullSafe(terms[at_doc]) & (F.xxhash64(docs["text"]) == terms[at_version]), "left")
    for kind, (form, hint, valid) in KINDS.items():
        text = F.col("text")
        found = F.concat(matches(text, form), F.array(F.lit("")))
        pieces = F.zip_with(F.split(text, form, -1), found, lambda gap, m: F.concat(gap, F.when((m != "") & valid(m), F.lit(f"[{kind}]")).otherwise(m)))
        docs = docs.withColumn("text", F.when(text.rlike(hint), F.array_join(pieces, "")).otherwise(text))
    # Terms go last, as an address without its name would no longer be seen as one; the kinds put in stay.
    outside = F.concat(F.lit(rf"(\[(?:{'|'.join(KINDS)})\])|"), F.col(pattern))
    docs = docs.withColumn("text", F.when(F.col(pattern).isNull(), F.col("text")).otherwise(F.regexp_replace("text", outside, F.lit("$1"))))
    return docs.select(*columns)
