"""Classify action log rows by action type.

The log has no action type column, so the type is derived from the first populated field, in this order:
clicked category, order list, payment list, search keyword.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, expr, when

from shoptrail.functions.ids import parse_id_list

# Both null and -1 mean that nothing was clicked. Product 0 is a voucher, not a product.
HAS_CATEGORY_CLICK = "click_category_id != -1"
HAS_PRODUCT_CLICK = "click_product_id > 0"


def shopping_action_type() -> Column:
    """Classify a row as ``click``, ``order`` or ``pay``; null for rows not attributed to any category."""
    return expr(f"""CASE WHEN {HAS_CATEGORY_CLICK} THEN 'click'
                 WHEN order_category_ids IS NOT NULL THEN 'order'
                 WHEN pay_category_ids IS NOT NULL THEN 'pay' END""")


def action_type() -> Column:
    """Classify a row as ``click``, ``order``, ``pay``, ``search`` or ``view``."""
    return coalesce(
        shopping_action_type(), expr("if(search_keyword IS NULL, 'view', 'search')")
    )


def attributed_category_ids() -> Column:
    """Return a row's attributed category IDs, preserving order and duplicates; null for searches and views."""
    order_or_pay_ids = parse_id_list("coalesce(order_category_ids, pay_category_ids)")
    return when(expr(HAS_CATEGORY_CLICK), array("click_category_id")).otherwise(
        order_or_pay_ids
    )
