"""Column expressions shared by the operators."""

from crmframe.functions.columns import field_path, quote
from crmframe.functions.text import email_key, parse_select, unicode_lower
from crmframe.functions.timefmt import iso_instant

__all__ = ["field_path", "quote", "email_key", "parse_select", "unicode_lower", "iso_instant"]
