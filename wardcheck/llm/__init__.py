"""Preparing text corpora for language-model training.

Every operator is a function of DataFrames with its own columns as result; the jobs in
``wardcheck.llm.jobs`` apply them to the tables of a folder.  Common rules:

* A null text counts as an empty one; texts are processed whole, whatever their length.
* Only the columns named by the arguments are read.  Other columns are ignored, so they may
  have any name; results hold only the columns that the operator documents.
* Rows are never merged by accident: a repeated row gives a repeated result row, unless the
  operator says otherwise.  An empty input gives an empty result with the same columns.
"""
