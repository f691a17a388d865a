"""Personal data in texts: fixed formats, and more of it by bootstrapping from its surroundings.

Emails, IP addresses, card and phone numbers with a sound format are found
directly. They seed a second search: the words around a seed are a pattern,
patterns are scored by how many of the identifier-like words they surround are
known, instances by the patterns that surround them, in turns. Instances that
trusted patterns find are personal data too, though their format is unusual.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.llm.tables import possible_groups, saved

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match begins where a run of digits begins, so a failed run is read once.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What makes a word a possible identifier: an @ or four digits close together.
TELLING = re.compile(r"@|[0-9](?:[^\s0-9]{0,2}[0-9]){3}")
SPACE = re.compile(r"\s")
WORDS = re.compile(r"[^\s\d]+")
DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

LEAST_SEEDS = 3  # different known instances that a pattern needs
LEAST_TRUST = 0.8  # share of known instances from which a pattern is trusted


def _luhn(digits: str) -> bool:
    own, doubled = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, own)) + sum(DOUBLED[int(d)] for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of all well-formed personal data, in order; ends are exclusive."""
    found = []
    last = 0
    for domain in DOMAIN.finditer(text) if "@" in text else ():
        start = domain.start()
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < domain.start():
            last = domain.end()
            found.append((start, 0, last))
    for match in IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]  # any number of zeros may lead
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def written(spans: list[tuple[int, int, int]]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def surroundings(text: str, places: list[tuple[int, int]]) -> list[tuple[str, str]]:
    """The two words before each place (start, end) and the word after it, lower-cased, without digits.

    The text is read twice at most, however many places there are.
    """
    found = [["", ""] for _ in places]
    before, runs = ["", ""], WORDS.finditer(text)
    run = next(runs, None)
    for at in sorted(range(len(places)), key=lambda at: places[at]):
        start = places[at][0]
        while run and run.end() <= start:
            before, run = [before[1], run[0]], next(runs, None)
        cut = [text[run.start() : start]] if run and run.start() < start else []
        found[at][0] = " ".join(filter(None, [*before, *cut][-2:])).lower()
    runs = WORDS.finditer(text)
    run = next(runs, None)
    for at in sorted(range(len(places)), key=lambda at: places[at][1]):
        end = places[at][1]
        while run and run.end() <= end:
            run = next(runs, None)
        found[at][1] = text[max(run.start(), end) : run.end()].lower() if run else ""
    return [(left, right) for left, right in found]


def instances(text: str, spans: list[tuple[int, int, int]]) -> list[tuple]:
    """Identifier-like parts of a text with their surroundings: (value, start, end, kind or None, left, right)."""
    found = [(start, end, KINDS[kind]) for start, kind, end in spans]
    at = last = 0
    for match in TELLING.finditer(text):
        if match.start() < last:
            continue
        start = match.start()
        while start > last and not text[start - 1].isspace():
            start -= 1
        over = SPACE.search(text, match.end())
        last = over.start() if over else len(text)
        word = text[start:last]
        start += len(word) - len(word.lstrip("\"'([{<"))
        end = last - (len(word) - len(word.rstrip("\"')]}>.,;:!?")))
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        if end > start and not (at < len(spans) and spans[at][0] < end):
            found.append((start, end, None))
    around = surroundings(text, [(start, end) for start, end, _ in found]) if found else []
    return [(text[start:end], start, end, kind, left, right) for (start, end, kind), (left, right) in zip(found, around)]


def _extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch.pop("text")
        spans = [base_spans(text) for text in texts]
        for place, kind in enumerate(KINDS):
            batch[f"n_{kind}"] = [sum(s[1] == place for s in own) for own in spans]
        batch["base"] = [written(own) for own in spans]
        batch["base_sha256"] = [hashlib.sha256(base.encode()).hexdigest() for base in batch["base"]]
        batch["instances"] = [[dict(zip(("value", "start", "end", "kind", "left", "right"), i)) for i in instances(text, own)] for text, own in zip(texts, spans)]
        yield batch


def discovered(found: DataFrame) -> DataFrame:
    """Values that trusted patterns mark as personal data: rows (value, kind).

    ``found`` holds instances (value, kind or null, left, right). A pattern is
    the words before an instance, or the word before and after it. Its trust in a kind is
    the share of its different values known as that kind; values found join
    the known ones for the next round, until a round finds no new value.
    """
    words = F.split("left", " ")
    patterns = F.array(F.when(F.size(words) > 1, F.concat(F.lit("before:"), "left")), F.when((F.col("left") != "") & (F.col("right") != ""), F.concat(F.lit("around:"), F.element_at(words, -1), F.lit(" _ "), "right")))
    graph = saved(found.select("value", "kind", F.explode(patterns).alias("pattern")).where("pattern is not null").groupBy("pattern", "value").agg(F.min("kind").alias("kind")), "graph")
    known = graph.select("value", F.lit(None).cast("string").alias("guess")).limit(0)
    while True:
        state = graph.join(known, "value", "left").select("pattern", "value", F.coalesce("kind", "guess").alias("kind"))
        by_kind = state.groupBy("pattern").agg(F.count("*").alias("all"), *(F.count_if(F.col("kind") == k).alias(k) for k in KINDS))
        best = F.array_max(F.array(*(F.struct(F.col(k).alias("n"), F.lit(k).alias("kind")) for k in KINDS)))
        trusted = by_kind.withColumn("best", best).where((F.col("best.n") >= LEAST_SEEDS) & (F.col("best.n") >= LEAST_TRUST * F.col("all")) & (F.col("best.n") < F.col("all")))
        marked = graph.where("kind is null").join(trusted.select("pattern", F.col("best.kind").alias("found"), (F.col("best.n") / F.col("all")).alias("trust")), "pattern")
        new = marked.groupBy("value").agg(F.max(F.struct("trust", "found"))["found"].alias("guess"))
        before, known = known, saved(known.unionAll(new).groupBy("value").agg(F.min("guess").alias("guess")), "known")
        if known.join(before, "value", "left_anti").isEmpty():
            break
    return known.select("value", F.col("guess").alias("kind"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans and text_hash.

    Counts and hash cover the well-formed spans; ``spans`` adds the discovered
    ones. A null text counts as empty. Repeated rows are searched one by one;
    other columns are ignored; no rows give no rows.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    item = "array<struct<value:string,start:bigint,end:bigint,kind:string,left:string,right:string>>"
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    texts = documents.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    rows = saved(texts.mapInPandas(_extracted, f"doc_id {kind}, text_hash long, {counts}, base string, base_sha256 string, instances {item}"), "personal")
    found = rows.select("text_hash", F.explode("instances").alias("i")).select("text_hash", "i.*")
    more = found.where("kind is null").drop("kind").join(discovered(found), "value").distinct()
    order = F.create_map(*(x for at, k in enumerate(KINDS) for x in (F.lit(k), F.lit(at))))
    added = more.groupBy("text_hash").agg(F.collect_list(F.struct("start", order[F.col("kind")].alias("place"), "kind", "end")).alias("added"))
    parts = F.transform(F.filter(F.split("base", ","), lambda s: s != ""), lambda s: F.split(s, ":"))
    base = F.transform(parts, lambda p: F.struct(p[1].cast("long").alias("start"), order[p[0]].alias("place"), p[0].alias("kind"), p[2].cast("long").alias("end")))
    every = F.array_join(F.transform(F.array_sort(F.concat(base, "added")), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return rows.join(added, "text_hash", "left").select(
        "doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", F.when(F.col("added").isNull(), F.col("base")).otherwise(every).alias("spans"), "text_hash"
    )


def redact(text: str, spans: str) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans go as one."""
    parts, last = [], 0
    for span in filter(None, spans.split(",")):
        kind, start, end = span.split(":")
        if int(start) >= last:
            parts += [text[last : int(start)], f"[{kind}]"]
        last = max(last, int(end))
    return "".join([*parts, text[last:]])


def redact_documents(documents: DataFrame) -> DataFrame:
    """The documents with all personal data in their texts replaced; a column n_chars follows the new texts, other columns stay.

    A null text stays null.
    """
    spans = saved(find_personal_data(documents).where("spans <> ''").groupBy("text_hash").agg(F.min("spans").alias("spans")), "spans")
    replace = F.pandas_udf(lambda text, own: pd.Series([redact(t, s) if s else t for t, s in zip(text, own)]), "string")
    # The row travels as a whole, so no name of its columns can clash.
    keyed = documents.select(F.xxhash64("text").alias("key"), F.struct("*").alias("row"))
    found = possible_groups(keyed, spans.select(F.col("text_hash").alias("key"), F.lit(0).alias("group")), 1)
    joined = found.where(F.size("groups") > 0).join(spans.withColumnRenamed("text_hash", "key"), "key", "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(replace("row.text", F.coalesce("spans", F.lit(""))))
    clean = found.where(F.size("groups") == 0).select("row", F.col("row.text").alias("redacted"))
    redacted = clean.unionAll(joined.select("row", text.alias("redacted")))
    changed = {"text": F.col("redacted")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.char_length("redacted").cast(documents.schema["n_chars"].dataType)
    return redacted.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in documents.columns))
