"""Product weight text to kilograms, and weight bands.

Weights arrive as text such as ``1.6kg``, ``250ml``, ``16oz``, ``77g .`` or
multipacks like ``2 x 3 x 50ml``. The conversion is a pure column expression:
suffix tests pick the unit, ``split`` breaks a multipack into parts and a
higher-order ``aggregate`` multiplies them, all inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grams per unit, by unit suffix, checked in this order ('kg' before 'g').
GRAMS_PER_UNIT: tuple[tuple[str, float], ...] = (("kg", 1000.0), ("oz", 28.35), ("g", 1.0))

# A multipack part: optional sign, digits, optional fraction, spaces around.
NUMBER_PART = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"

# Default weight bands: edges in kilograms and the label of each band.
WEIGHT_CLASS_EDGES: tuple[float, ...] = (1.0, 10.0, 40.0)
WEIGHT_CLASS_LABELS: tuple[str, ...] = ("small", "medium", "large", "freight")


def weight_to_kg(col: Column | str) -> Column:
    """Convert weight text to kilograms; invalid text gives null.

    Case-sensitive rules, in order: one trailing `` .`` is removed; a trailing
    ``ml`` counts as ``g``; the suffix ``kg``, ``oz`` or ``g`` gives the unit,
    any other ending gives null; the rest is split on the exact text `` x ``
    and every part must be a decimal number. The result is the product of the
    parts times the unit's grams, divided by 1000.
    """
    raw = F.col(col) if isinstance(col, str) else col
    # \z anchors at the very end of the text; Java's $ would also match just
    # before a final line break.
    text = F.regexp_replace(F.regexp_replace(raw, r" \.\z", ""), r"ml\z", "g")
    units = "|".join(unit for unit, _ in GRAMS_PER_UNIT)
    unit = F.regexp_extract(text, rf"({units})\z", 1)
    body = F.regexp_replace(text, rf"({units})\z", "")
    factor = None
    for suffix, grams in GRAMS_PER_UNIT:
        factor = (F.when(unit == suffix, F.lit(grams)) if factor is None
                  else factor.when(unit == suffix, F.lit(grams)))

    parts = F.split(body, " x ", -1)
    all_numbers = F.forall(parts, lambda p: p.rlike(NUMBER_PART))
    product = F.aggregate(parts, F.lit(1.0), lambda acc, p: acc * F.trim(p).try_cast("double"))
    return F.when(factor.isNotNull() & all_numbers, product * factor / F.lit(1000.0))


def weight_class(kg: Column | str,
                 edges: Sequence[float] = WEIGHT_CLASS_EDGES,
                 labels: Sequence[str] = WEIGHT_CLASS_LABELS) -> Column:
    """Label a weight by half-open bands: below edges[0] is labels[0], and so on.

    ``labels`` has one more entry than ``edges``; null weight gives null.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("weight_class needs one more label than edges")
    value = F.col(kg) if isinstance(kg, str) else kg
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(value < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
