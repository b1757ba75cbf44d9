"""Preparing document collections for language-model training.

Each module holds one operator on a DataFrame of documents; ``queries`` applies
them to the tables of a data folder. Nothing else in the library imports this
package.
"""
