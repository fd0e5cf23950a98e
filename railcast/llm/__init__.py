"""Operators that prepare a text corpus for training language models; see README.md in this directory.

The rest of the library doesn't depend on this subpackage.
"""
