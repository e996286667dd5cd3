"""Fixed schema, patterns and descriptions shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns of a raw order snapshot, in header order.
RAW_COLUMNS = (
    "customer_id", "customer_name", "customer_phone", "customer_email",
    "order_id", "order_date", "order_total", "order_items",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

# Whole-value patterns (each is anchored with \A ... \z where it is used).
EMAIL_PATTERN = r"[a-z0-9._%+-]+@[a-z0-9.-]+[.][a-z]{2,}"
DIGITS_PATTERN = r"[0-9]+"
MONEY_PATTERN = r"[0-9]+([.][0-9]{1,2})?"
WHOLE_PATTERN = r"[0-9]+([.]0+)?"
ISO_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Phone values that mean "no phone", compared after removing quotes, trimming
# spaces and upper-casing.
PHONE_PLACEHOLDERS = ("", "N/A", "NULL", "123456")

ID_TYPE = T.DecimalType(38, 0)
QUANTITY_TYPE = T.DecimalType(18, 0)
MONEY_TYPE = T.DecimalType(18, 2)
LINE_REVENUE_TYPE = T.DecimalType(20, 2)
UNITS_SUM_TYPE = T.DecimalType(28, 0)
REVENUE_SUM_TYPE = T.DecimalType(30, 2)

TABLE_DESCRIPTIONS = {
    "dim_customer": "Type 1 customer dimension: attributes of each customer's latest order, contacts cleaned.",
    "dim_product": "Product dimension: one row per exact product code with the name of its latest order line.",
    "fct_orders": "Order header fact: one row per staged order row, not deduplicated; do not sum totals after joining lines.",
    "fct_order_items": "Order line fact: one row per array position of each order; prices stay on lines.",
    "stg_orders": "Typed raw snapshot rows: ids, date, money total and parsed items; bad values become NULL.",
    "stg_customers": "Customer attributes from each customer's latest order, with cleaned phone and email.",
    "stg_order_items": "Order items flattened to lines keyed by order and zero-based position.",
    "agg_weekly_product": "Units, distinct orders and revenue per Monday-start week and product, tied leaders flagged.",
}

COLUMN_DESCRIPTIONS = {
    "customer_id": "Customer number read as an integer; NULL when unreadable.",
    "customer_name": "Name as typed, trimmed of spaces; NULL when blank.",
    "customer_phone": "Phone with quotes removed and placeholders turned into NULL.",
    "customer_email": "Lower-cased, trimmed email of plain address shape, else NULL.",
    "order_id": "Order number read as an integer; NULL when unreadable.",
    "order_date": "Order date when the text is a real yyyy-mm-dd day, else NULL.",
    "order_total": "Header total in money units with two decimals; NULL when unreadable.",
    "order_item_id": "Line key: order number, a colon and the zero-based position.",
    "line_number": "Zero-based position of the line in the order's item array.",
    "product_id": "Exact, case-sensitive product code, trimmed of spaces.",
    "product_name": "Product name, trimmed of spaces; NULL when blank.",
    "quantity": "Units on the line as a whole number.",
    "unit_price": "Price of one unit on this line.",
    "line_revenue": "Quantity times unit price.",
    "week_start": "Monday on or before the order date.",
    "units_sold": "Sum of line quantities.",
    "order_count": "Distinct orders; not additive across products.",
    "revenue": "Sum of line revenue.",
    "is_top_seller": "1 when the revenue equals the week's highest, else 0; ties all get 1.",
}
