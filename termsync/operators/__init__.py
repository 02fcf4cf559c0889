"""Pure DataFrame operators: tables in, tables out; nothing here writes."""
