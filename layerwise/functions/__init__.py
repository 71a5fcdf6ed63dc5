"""Scalar column functions: every function returns a ``Column`` built from
Spark built-ins, so it stays inside whole-stage code generation."""

from layerwise.functions.scalar import (
    clean_text,
    extract_number,
    haversine_distance,
    number_text,
    parse_date,
    reformat_date,
    safe_add,
    safe_divide,
    safe_subtract,
    split_change,
    surrogate_key,
    timestamp_text,
    url_host,
    url_parameter,
    url_path,
    width_bucket,
)

__all__ = [
    "clean_text",
    "extract_number",
    "haversine_distance",
    "number_text",
    "parse_date",
    "reformat_date",
    "safe_add",
    "safe_divide",
    "safe_subtract",
    "split_change",
    "surrogate_key",
    "timestamp_text",
    "url_host",
    "url_parameter",
    "url_path",
    "width_bucket",
]
