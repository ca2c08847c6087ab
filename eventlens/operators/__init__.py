"""Generic DataFrame transformations with no shop-specific business logic.

All operators stay distributed under data skew, where one key holds a large share of the rows.
"""
