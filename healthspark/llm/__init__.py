"""Preparation of text corpora for language-model training.

Operators take DataFrames with the columns they name and ignore the rest;
each module's query function applies its operator to a data-set folder.
"""
