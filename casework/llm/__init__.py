"""Operators for preparing text corpora for language models.

Each module holds one operator over a table of documents and the query that
applies it to a folder of tables.  Nothing else in the library imports this
package.
"""
