"""Sampling a corpus so that its tokens meet target shares in several dimensions at once.

Documents are summed into cells, one per combination of values. Iterative proportional fitting
(Deming and Stephan, 1940) then scales the cells' weights to each dimension's targets in turn until
they settle, and a cell's weight is the probability with which its documents are drawn. Only
built-in expressions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    create_map,
    greatest,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    size,
    split,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tillstream.operators.joins import lookup
from tillstream.sources.workspace import materialize_to_parquet

Target = Mapping[object, float] | float

_CELLS_PER_TASK = 1_000_000
# The weight of a cell whose target is out of reach would otherwise grow without end.
_MAX_WEIGHT = 1e12
_RANDOM_BITS = 53


def profile_documents(documents: DataFrame, topics: int = 8) -> DataFrame:
    """``doc_id``, ``source`` and ``lang``, with a ``topic`` and ``n_tokens`` taken from the text.

    Tokens are the words between ASCII white space. The topic, for a corpus that has no such label,
    is a bucket of the MinHash of the words: the more words two texts share, the likelier they share
    it. A text without words has no tokens and a null topic.
    """
    words = array_remove(
        split(coalesce(col("text").cast("string"), lit("")), r"\s"), ""
    )
    hashes = transform(words, lambda word: xxhash64(word))
    return documents.select("doc_id", "source", "lang", hashes.alias("hashes")).select(
        "doc_id",
        "source",
        "lang",
        pmod(array_min("hashes"), lit(topics)).cast("int").alias("topic"),
        size("hashes").cast("long").alias("n_tokens"),
    )


def sample_mixture(
    documents: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_sweeps: int = 50,
) -> DataFrame:
    """Draw about ``token_share`` of all ``n_tokens``, divided over each dimension by its target.

    ``targets`` maps a column to the weights of its values, where an unlisted value gets none, or
    to an exponent for their sizes: 1 keeps the shares and 0 evens them out. No document is drawn
    twice, so a value with too few tokens is taken whole and falls short. Fitting ends when a sweep
    moves no probability by ``tolerance``, or after ``max_sweeps``; of targets that contradict each
    other, the last is met best.

    Returns every row's ``doc_id``, dimensions and ``n_tokens``, its ``probability`` and whether it
    is ``sampled``. The draw depends only on id and ``seed``, so repeated rows share their fate.
    Null is a value like any other, null or negative tokens count as none, a value without tokens
    is never drawn, and other columns are ignored.
    """
    if not targets or not 0 <= token_share <= 1:
        raise ValueError("give at least one target, and a token share from 0 to 1")
    keys = {
        f"_value_{place}": _null_safe_key(col(name))
        for place, name in enumerate(targets)
    }
    rows = documents.select("doc_id", *targets, "n_tokens")
    keyed = rows.withColumns(keys)
    tokens = F.sum(greatest("n_tokens", lit(0))).cast("double")
    cells = materialize_to_parquet(keyed.groupBy(*keys).agg(tokens.alias("tokens")))
    count, total = cells.agg(F.count("*"), F.sum("tokens")).first()

    tasks = count // _CELLS_PER_TASK + 1
    fitted = cells = cells.coalesce(tasks)
    for key, target in zip(keys, targets.values()):
        fitted = lookup(
            fitted,
            _target_marginals(cells, key, target, token_share * (total or 0.0)),
            key,
        )
    fitted = materialize_to_parquet(
        fitted.withColumn("weight", lit(float(token_share)))
    )
    for _ in range(max_sweeps):
        fitted = fitted.coalesce(tasks).withColumn("before", _sampling_probability())
        for key in keys:
            fitted = _rake_weights(fitted, key)
        fitted = materialize_to_parquet(fitted)
        if fitted.filter(
            F.abs(_sampling_probability() - col("before")) >= tolerance
        ).isEmpty():
            break

    chances = fitted.select(*keys, _sampling_probability().alias("probability"))
    draw = (
        shiftrightunsigned(xxhash64("doc_id", lit(seed)), 64 - _RANDOM_BITS)
        / 2**_RANDOM_BITS
    )
    drawn = lookup(keyed, chances, list(keys)).drop(*keys)
    return drawn.withColumn("sampled", draw < col("probability"))


def _null_safe_key(value: Column) -> Column:
    """A value as text that is never null, so that null can be joined on too."""
    return coalesce(concat(lit("="), value.cast("string")), lit(""))


def _sampling_probability() -> Column:
    return least("weight", lit(1.0))


def _target_marginals(
    cells: DataFrame, key: str, target: Target, budget: float
) -> DataFrame:
    """The tokens that each value of a dimension should contribute."""
    sizes = cells.groupBy(key).agg(F.sum("tokens").alias("size"))
    if isinstance(target, Mapping):
        if not target or min(target.values()) < 0:
            raise ValueError("a target needs weights, and none of them may be negative")
        pairs = [
            (_null_safe_key(lit(value)), lit(float(weight)))
            for value, weight in target.items()
        ]
        wish = try_element_at(
            create_map(*(it for pair in pairs for it in pair)), col(key)
        )
    else:
        wish = F.pow("size", float(target))
    wishes = sizes.select(key, when(col("size") > 0, wish).alias("wish"))
    all_wishes = wishes.agg(F.sum("wish")).first()[0] or 1.0
    goal = coalesce(col("wish") * (budget / all_wishes), lit(0.0))
    return wishes.select(key, goal.alias(f"{key}_goal"))


def _rake_weights(cells: DataFrame, key: str) -> DataFrame:
    """Scale the weights so that the tokens expected of each value approach its goal."""
    expected = cells.groupBy(key).agg(
        F.sum(col("tokens") * _sampling_probability()).alias("expected")
    )
    factor = coalesce(try_divide(f"{key}_goal", "expected"), lit(0.0))
    weight = least(col("weight") * factor, lit(_MAX_WEIGHT))
    return lookup(cells, expected, key).withColumn("weight", weight).drop("expected")
