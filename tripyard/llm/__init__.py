"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame-to-DataFrame functions and the
job that applies it to the stored ``documents`` table.
"""
