"""Card number masking."""

from pyspark.sql import Column, functions as F

MASK_PREFIX = "xxxx-xxxx-xxxx-"
SHORT_MASK = "xxxx"


def mask_card(card: Column | str) -> Column:
    """Mask a card number, revealing only its fourth dash-separated group.

    Trailing empty groups are dropped before counting, so ``1111-2222-3333-``
    has three groups. Fewer than four groups gives ``xxxx``; otherwise the
    result is ``xxxx-xxxx-xxxx-`` plus the fourth group, even when more groups
    follow or the group is empty. A null card stays null.
    """
    card = F.col(card) if isinstance(card, str) else card
    groups = F.split(F.regexp_replace(card, "-+$", ""), "-")
    return (F.when(card.isNull(), F.lit(None).cast("string"))
            .when(F.size(groups) < 4, F.lit(SHORT_MASK))
            .otherwise(F.concat(F.lit(MASK_PREFIX), F.get(groups, 3))))
