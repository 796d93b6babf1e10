"""Declarative layouts that locate tables in workbooks. Supporting a new table only requires a new layout."""
