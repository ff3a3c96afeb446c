"""Warehouse maintenance: schema migrations, ad hoc SQL and sampling for development."""
