"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator that takes DataFrames and returns a DataFrame;
``jobs`` applies them to whole tables.
"""
