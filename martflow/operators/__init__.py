"""Relational building blocks: cleansing, the dimension join, grouping, reshaping."""
