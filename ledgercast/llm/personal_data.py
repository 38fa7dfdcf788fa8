"""Personal data by pattern, and by context learned from what the patterns find.

Four patterns find e-mail addresses, IP addresses, payment cards and phone
numbers with their positions. Their matches are the seeds of a bootstrap: words
that stand before or after many different identifiers of one kind, and hardly
before or after other tokens of that sort, become lexical patterns ("fax:").
Patterns and instances form a graph; confidence flows from known instances to
patterns and from patterns to instances that no regular expression accepts, until
a round changes nothing. Everything runs in SQL functions; the text is scanned once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.columns import free_name, materialise, text_or_empty

# Kinds in the order in which equal starts are listed. The patterns are possessive and start only where a run of
# their characters starts (or the last match ended): the same matches, in linear time and without deep recursion.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A character without which a kind can't occur, and a cheap test for those that need several digits.
MARKS = {"email": "@", "ip": ".", "phone": "+"}
OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

# What a token must look like to be accepted from its context as an identifier of the kind.
LOOSE = {
    "email": r"^\S+(?:@|\(at\)|\[at\])\S+$",
    "ip": r"^(?:[0-9]{1,3}[.:-]){3}[0-9]{1,3}$|^[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}$",
    "card": r"^[0-9X*](?:[\x20.-]?[0-9X*]){11,18}$",
    "phone": r"^\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}$",
}
# A token with a digit or an at sign, also a written one; numbers parted by single blanks are one token.
WRITTEN_AT = r"[(\[]at[)\]]"
IDENTIFIER = (
    r"(?<!\S)(?:[(+]{0,2}[0-9][0-9().-]*+(?:\x20[(]?[0-9][0-9().-]*+)*+(?=[.,;:!?)]*+(?!\S))|[^\s0-9@]*+[0-9@]\S*+"
    rf"|[^\s(\[]*+(?:(?!{WRITTEN_AT})[(\[][^\s(\[]*+)*+{WRITTEN_AT}\S*+)"
)
CLOSING = ".,;:!?)\"'"

MATCHES = "array<struct<start:int,end:int,hit:string,before:string,after:string>>"
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"

MIN_SUPPORT = 5  # different instances beside a context word, known or believed
MIN_CONFIDENCE = 0.9
STEPS = 1000  # confidence and belief are whole numbers of 1/STEPS, so that the rounds come to an end
BLOCK = 256  # matches that are placed together


def _digits(hit: Column) -> Column:
    return F.translate(hit, "+ ().-", "")


def _passes_luhn(digits: Column) -> Column:
    """Luhn check of a string of at most 19 digits."""
    padded = F.lpad(digits, 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = reduce(lambda a, b: a + b, [F.substring(doubled if i % 2 else padded, i, 1).try_cast("int") for i in range(1, 21)])
    return total % 10 == 0


def is_valid(kind: str, hit: Column) -> Column:
    """Whether a match of the kind's pattern is an identifier."""
    if kind == "ip":
        return hit.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        digits = _digits(hit)
        return F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(hit)).between(9, 15)
    return F.lit(True)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def blocks(values: Column, length: Column) -> Column:
    """An array that is not empty as an array of arrays of at most ``length`` elements."""
    return F.transform(F.sequence(F.lit(1), F.size(values), length), lambda first: F.slice(values, first, length))


def located(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` as structs (start, end, hit, before, after): code points, and the text between matches.

    The pieces between the matches give the positions: a match starts where
    all pieces and matches before it end. Appending copies an array, so matches
    are gathered in blocks, and the time grows with their number.
    """
    steps = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    steps = steps.cast("array<struct<gap:string,hit:string>>")
    none, empty = F.lit(None).cast("struct<start:int,end:int,hit:string,before:string>"), F.array().cast(MATCHES)
    start = F.struct(F.lit(0).alias("at"), none.alias("open"), F.array().cast(f"array<{MATCHES}>").alias("blocks"))

    def step(done: Column, part: Column) -> Column:
        last, begin = done["open"], done["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["hit"]), F.lit(0))
        item = F.struct(*[last[name].alias(name) for name in ("start", "end", "hit", "before")], part["gap"].alias("after"))
        found = F.when(last.isNull(), done["found"]).otherwise(F.array_append(done["found"], item))
        open_ = F.when(part["hit"].isNotNull(), F.struct(begin.alias("start"), end.alias("end"), part["hit"].alias("hit"), part["gap"].alias("before")))
        return F.struct(end.alias("at"), open_.alias("open"), found.alias("found"))

    def block(done: Column, parts: Column) -> Column:
        begin = F.struct(done["at"].alias("at"), done["open"].alias("open"), empty.alias("found"))
        return F.aggregate(parts, begin, step, lambda s: F.struct(s["at"].alias("at"), s["open"].alias("open"), F.array_append(done["blocks"], s["found"]).alias("blocks")))

    return bound(steps, lambda s: F.aggregate(blocks(s, F.lit(BLOCK)), start, block, lambda done: F.flatten(done["blocks"])))


def base_spans(text: Column) -> Column:
    """All matches of the four patterns as structs (start, rank of the kind, kind, end), sorted."""
    kinds = []
    for rank, kind in enumerate(PATTERNS):
        there = F.contains(text, F.lit(MARKS[kind])) if kind in MARKS else text.rlike(r"[0-9][\x20-]?[0-9]")
        kinds.append(F.when(there, _spans_of(text, rank, kind)).otherwise(F.array().cast(SPANS)))
    return F.array_sort(F.concat(*kinds))


def _spans_of(text: Column, rank: int, kind: str) -> Column:
    valid = F.filter(located(text, PATTERNS[kind]), lambda m: is_valid(kind, m["hit"]))
    return F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _edge_word(gap: Column, last: bool) -> Column:
    """The word of ``gap`` that touches the token, in lower case; empty if there is none."""
    plain = F.trim(F.translate(gap, "\t\n\x0b\x0c\r", "     "))
    return F.lower(F.substring_index(plain, " ", -1 if last else 1))


def mentions(text: Column) -> Column:
    """Identifier-like tokens as structs (start, end, token, contexts): the words beside them, marked by side."""

    def item(m: Column) -> Column:
        token = F.rtrim(m["hit"], F.lit(CLOSING))
        sides = F.array(F.concat(F.lit("before "), _edge_word(m["before"], True)), F.concat(F.lit("after "), _edge_word(m["after"], False)))
        return F.struct(m["start"].alias("start"), (m["start"] + F.length(token)).alias("end"), token.alias("token"), sides.alias("contexts"))

    return F.when(text.rlike(f"[0-9@]|{WRITTEN_AT}"), F.transform(located(text, IDENTIFIER), item))


def _known_kind(token: Column) -> Column:
    """The kind whose pattern and checks accept the whole token, else null."""
    out = F.lit(None).cast("string")
    for kind in reversed(PATTERNS):
        out = F.when(token.rlike(rf"^(?:{PATTERNS[kind]})$") & is_valid(kind, token), kind).otherwise(out)
    return out


def _possible_kinds(token: Column) -> Column:
    return F.array_compact(F.array(*[F.when(token.rlike(shape), kind) for kind, shape in LOOSE.items()]))


def learned_instances(tokens: DataFrame) -> DataFrame:
    """Unseen identifiers: (token, context, kind) that the bootstrap accepts, from rows (token, contexts).

    A pattern's confidence for a kind is the belief in its instances of that
    kind, over that plus its instances that are certainly something else.
    Counting different instances, not occurrences, keeps copied documents from
    making a pattern. Confidence and belief only grow, in steps, so the rounds end.
    """
    edges = tokens.select("token", F.explode("contexts").alias("context")).where("context not in ('before ', 'after ')").distinct()
    edges = edges.withColumn("known", _known_kind(F.col("token"))).withColumn("possible", _possible_kinds(F.col("token")))
    edges = materialise(edges)
    kinds = F.array(*[F.lit(kind) for kind in PATTERNS])
    certain = edges.where(F.col("known").isNotNull() | (F.size("possible") == 0))
    certain = materialise(certain.groupBy("context").agg(F.count("*").alias("n_certain"), *[F.count_if(F.col("known") == kind).alias(kind) for kind in PATTERNS]))
    seeds = certain.select("context", F.explode(F.arrays_zip(kinds, F.array(*PATTERNS)).cast("array<struct<kind:string,n_known:long>>")).alias("k"))
    seeds = seeds.select("context", "k.*").where("n_known > 0")
    open_ = edges.where(F.col("known").isNull()).select("token", "context", F.explode("possible").alias("kind"))

    belief = before = None
    while True:
        scored = seeds.withColumn("extra", F.lit(0.0))
        if belief is not None:  # what earlier rounds found supports contexts as the seeds do, also those without any seed
            extra = open_.join(belief, ["token", "kind"]).groupBy("context", "kind").agg((F.sum("belief") / STEPS).alias("more"))
            scored = seeds.join(extra, ["context", "kind"], "full")
            scored = scored.select("context", "kind", F.coalesce("n_known", F.lit(0)).alias("n_known"), F.coalesce("more", F.lit(0.0)).alias("extra"))
        support = F.col("n_known") + F.col("extra")
        good = scored.where(support >= MIN_SUPPORT).join(certain.select("context", "n_certain"), "context", "left")
        confidence = support / (F.coalesce("n_certain", F.lit(0)) + F.col("extra"))
        good = materialise(good.select("context", "kind", F.floor(confidence * STEPS).alias("confidence")).where(F.col("confidence") >= MIN_CONFIDENCE * STEPS))
        state = good.agg(F.count("*"), F.sum("confidence")).first()
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("confidence") / STEPS, F.lit(1 / STEPS)))))
        belief = open_.join(good, ["context", "kind"]).groupBy("token", "kind").agg(F.round((1 - doubt) * STEPS).cast("long").alias("belief"))
        if state == before or state[0] == 0:
            break
        before = state
    best = belief.where(F.col("belief") >= MIN_CONFIDENCE * STEPS).groupBy("token").agg(F.max_by("kind", F.struct("belief", "kind")).alias("kind"))
    return best


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``row_hash`` (of id and text), ``base`` spans and ``learned`` spans, both sorted.

    A span is a struct (start, rank, kind, end) in code points, end exclusive. A
    null text counts as an empty one, which has no spans. Repeated rows give
    repeated results, null ids stay, and other columns are not read.
    """
    text = text_or_empty(F.col(text_col))
    rows = materialise(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("row_hash"), base_spans(text).alias("base"), mentions(text).alias("mentions"))
    )
    tokens = rows.select("id", "row_hash", F.explode("mentions").alias("m")).select("id", "row_hash", "m.*")
    accepted = learned_instances(tokens)
    rank = F.array_position(F.array(*[F.lit(kind) for kind in PATTERNS]), F.col("kind")).cast("int") - 1
    spans = tokens.join(accepted, "token").select(F.col("id").alias("of_id"), F.col("row_hash").alias("of_hash"), F.struct("start", rank.alias("rank"), "kind", "end").alias("span"))
    spans = spans.groupBy("of_id", "of_hash").agg(F.array_sort(F.collect_set("span")).alias("learned"))
    joined = rows.join(spans, (F.col("row_hash") == F.col("of_hash")) & F.col("id").eqNullSafe(F.col("of_id")), "left")
    return joined.select(F.col("id").alias(id_col), "row_hash", "base", F.coalesce("learned", F.array().cast(SPANS)).alias("learned"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; a span that starts inside an earlier one joins it.

    Cutting a piece out of a string reads the string up to there. So blocks of
    about the square root of the number of spans first cut their own part out.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(state["own"], state["at"] - state["origin"] + 1, span["start"] - state["at"])
        done = F.when(span["start"] >= state["at"], F.concat(state["done"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise(state["done"])
        return F.struct(state["own"].alias("own"), state["origin"].alias("origin"), F.greatest(state["at"], span["end"]).alias("at"), done.alias("done"))

    def block(state: Column, part: Column) -> Column:
        own = F.substring(text, state["at"] + 1, F.greatest(F.element_at(part, -1)["start"] - state["at"], F.lit(0)))
        begin = F.struct(own.alias("own"), state["at"].alias("origin"), state["at"].alias("at"), F.lit("").alias("done"))
        return F.aggregate(part, begin, step, lambda s: F.struct(s["at"].alias("at"), F.array_append(state["parts"], s["done"]).alias("parts")))

    end = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    length = lambda spans: F.ceil(F.sqrt(F.size(spans))).cast("int")
    return bound(spans, lambda s: F.when(F.size(s) > 0, F.aggregate(bound(length(s), lambda n: blocks(s, n)), start, block, end)).otherwise(text))


def mask(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all personal data in the text masked; the other columns and the null texts stay."""
    found = find(docs, id_col, text_col)
    found = found.select(F.col(id_col).alias("found_id"), F.col("row_hash").alias("found_hash"), F.array_sort(F.concat("base", "learned")).alias("found_spans"))
    found = materialise(found.where(F.size("found_spans") > 0).dropDuplicates(["found_id", "found_hash"]))
    row, hashed = free_name(docs, "masked_row"), free_name(docs, "row_hash")
    rows = docs.select(F.struct(*docs.columns).alias(row), F.xxhash64(F.col(id_col), text_or_empty(F.col(text_col))).alias(hashed))
    joined = rows.join(found, (F.col(hashed) == F.col("found_hash")) & F.col(row)[id_col].eqNullSafe(F.col("found_id")), "left")
    text = F.col(row)[text_col]
    new = F.when(F.col("found_spans").isNull(), text).otherwise(masked(text, F.col("found_spans")))
    return joined.select(*[new.alias(name) if name == text_col else F.col(row)[name].alias(name) for name in docs.columns])
