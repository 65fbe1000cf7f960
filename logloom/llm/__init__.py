"""Preparation of text for language-model training: selection, de-duplication, encoding and output.

Each module holds one operator with its own interface over DataFrames.
``queries`` applies them to a folder of tables with production parameters.
"""
