"""Replacing personal data by surrogates that read like the real thing, in plain Spark SQL.

A surrogate follows from a secret key and the entity, so all mentions of an entity in the corpus get
the same one. It is checked against all real entities and all other surrogates of its kind, and
drawn again if it is taken, so different entities stay different and none turns into a real one.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable
from functools import partial
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    create_map,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from spokeline.llm.corpus import let, text_or_empty
from spokeline.llm.entities import (
    FORMATTED_KINDS,
    GIVEN_NAMES,
    KINDS,
    NAME_PATTERN,
    PERSON_PATTERN,
    WORD_END,
    WORD_START,
    EntityKind,
)
from spokeline.operators.lookup import salted_join
from spokeline.storage import checkpoint, checkpoint_with_totals

GIVEN_NAME = "given_name"
_FORMATTED_PATTERN = "|".join(kind.pattern for kind in FORMATTED_KINDS.values())
# Every formatted kind matches this lookahead, which is far cheaper than trying each pattern.
_FORMATTED_LOOKAHEAD = r"(?=[\d+(]|[\p{L}\p{N}._%+-]{1,256}+@)"
_ENTITIES_TYPE = "array<struct<kind: string, surrogate: string>>"


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Add a pseudonymised ``clean_text`` and its ``entities`` (``kind``, ``surrogate``).

    Email and IP addresses and card, social security and phone numbers keep their script, separators
    and length; a value grows only when its format has no unused values left. A name is detected
    when it follows a title or starts with a common given name, and then wherever any part of it
    recurs in the same document. Family names keep their script and gendered suffix. Given names are
    replaced by others of the same script and gender.

    Null texts, empty texts and texts without PII pass through unchanged, without a shuffle. All
    rows are preserved regardless of id, and existing columns with the output names are overwritten.
    If two entities collide on a surrogate, the one that sorts first gets it. Empty input gives an
    empty result. Anyone who can read the job's query plans can derive surrogates as if they had
    the key.
    """
    secret = hashlib.sha256(key.encode()).hexdigest()
    docs = docs.drop("clean_text", "entities").select(
        struct("*").alias("document"), "text"
    )
    has_pii = text_or_empty().rlike(_mention_pattern(PERSON_PATTERN))
    pii_docs = checkpoint(_with_patterns(docs.where(has_pii)))

    mentions = checkpoint(_identify_entities(pii_docs, secret))
    entities = (
        mentions.where(col("kind") != GIVEN_NAME).select("kind", "identity").distinct()
    )
    assigned = salted_join(
        mentions, _assign_surrogates(entities, secret), ["kind", "identity"], "left"
    )
    replacement = coalesce(
        _dispatch_by_kind(lambda kind: kind.spell(col("mention"), col("surrogate"))),
        _given_name_mapping(secret)[col("mention")],
    )
    sorted_replacements = sort_array(
        collect_list(struct("place", "kind", replacement.alias("surrogate")))
    )
    with_replacements = pii_docs.join(
        assigned.groupBy("row").agg(sorted_replacements.alias("found")), "row"
    )

    gaps = split("text", col("pattern"))
    segments = zip_with(
        gaps, "found.surrogate", lambda gap, surrogate: concat_ws("", gap, surrogate)
    )
    changed = with_replacements.select(
        "document",
        array_join(segments, "").alias("clean_text"),
        transform("found", lambda entity: entity.dropFields("place")).alias("entities"),
    )
    unchanged = docs.where(~has_pii).select(
        "document", "text", array().cast(_ENTITIES_TYPE)
    )
    return changed.union(unchanged).select("document.*", "clean_text", "entities")


def _mention_pattern(name_pattern: str) -> str:
    return f"{WORD_START}(?:{_FORMATTED_LOOKAHEAD}(?:{_FORMATTED_PATTERN})|{name_pattern}){WORD_END}"


def _with_patterns(docs: DataFrame) -> DataFrame:
    """Add a ``row`` id and a mention ``pattern`` that includes the names found in the document."""
    people = regexp_extract_all("text", lit(WORD_START + PERSON_PATTERN), 1)
    names = array_distinct(
        regexp_extract_all(array_join(people, " "), lit(NAME_PATTERN), 0)
    )
    prefix, suffix = _mention_pattern(r"(?=\p{Lu})(?:<names>)").split("<names>")
    pattern = concat(
        lit(prefix), array_join(array_append(names, "(?!)"), "|"), lit(suffix)
    )
    return docs.withColumns({"row": monotonically_increasing_id(), "pattern": pattern})


def _identify_entities(pii_docs: DataFrame, secret: str) -> DataFrame:
    matches = posexplode(regexp_extract_all("text", "pattern", 0)).alias(
        "place", "mention"
    )
    mention = col("mention")
    kind_name = coalesce(
        when(_given_name_mapping(secret)[mention].isNotNull(), GIVEN_NAME),
        *(
            when(mention.rlike(f"^(?:{kind.pattern})$"), name)
            for name, kind in KINDS.items()
        ),
    )
    classified = pii_docs.select("row", matches).withColumn("kind", kind_name)
    return classified.withColumn(
        "identity", _dispatch_by_kind(lambda kind: kind.identify(mention))
    )


def _assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign each entity a surrogate, retrying on collisions with real or assigned values."""
    surrogate_cols = ["kind", "surrogate"]
    is_unassigned = isnull("surrogate")
    pending = checkpoint(entities)
    reserved = pending.toDF(*surrogate_cols)
    assigned = None
    for attempt in count():
        seed = sha2(concat_ws(":", lit(secret), lit(attempt), "kind", "identity"), 256)
        candidate = let(seed, partial(_candidate_surrogate, attempt))
        candidates = (
            pending.withColumn("surrogate", candidate)
            .groupBy(*surrogate_cols)
            .agg(F.min("identity"))
        )
        accepted = candidates.toDF(*surrogate_cols, "identity").join(
            reserved, surrogate_cols, "anti"
        )
        results, totals = checkpoint_with_totals(
            pending.join(accepted, ["kind", "identity"], "left"),
            open=count_if(is_unassigned),
        )
        assigned = (
            assigned.union(results.where(~is_unassigned))
            if attempt
            else results.where(~is_unassigned)
        )
        if not totals.open:
            return assigned
        pending = results.where(is_unassigned).drop("surrogate")
        reserved = reserved.union(results.where(~is_unassigned).select(*surrogate_cols))


def _candidate_surrogate(attempt: int, seed: Column) -> Column:
    return _dispatch_by_kind(
        lambda kind: kind.candidate(col("identity"), seed, attempt)
    )


def _given_name_mapping(secret: str) -> Column:
    """Map each given name, one-to-one, to the next in a keyed permutation of its group."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        permuted = sorted(
            names,
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        mapping.update(zip(permuted, permuted[1:] + permuted[:1]))
    return create_map(*map(lit, chain.from_iterable(mapping.items())))


def _dispatch_by_kind(build_expr: Callable[[EntityKind], Column]) -> Column:
    cases = (
        when(col("kind") == name, build_expr(kind)) for name, kind in KINDS.items()
    )
    return coalesce(*cases)
