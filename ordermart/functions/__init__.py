"""Column-level rules used by the models, checks and profiles."""

from ordermart.functions.columns import (
    blank_to_null, clean_email, clean_phone, field_text, is_digits, is_money_text,
    is_whole_text, items_array, items_fields, items_from_sentinel, items_json_sentinel, json_kind,
    line_revenue, parse_items, plain_text, strict_date, to_id, to_money, to_quantity, top_seller_flag,
    week_start, whole_match, with_parsed_items,
)

__all__ = [
    "blank_to_null", "clean_email", "clean_phone", "field_text", "is_digits",
    "is_money_text", "is_whole_text", "items_array", "items_fields", "items_from_sentinel",
    "items_json_sentinel", "json_kind", "line_revenue", "parse_items", "plain_text", "strict_date",
    "to_id", "to_money", "to_quantity", "top_seller_flag", "week_start", "whole_match",
    "with_parsed_items",
]
