"""Operations that prepare text corpora for training: each works on any DataFrame of its kind.

``eventide.llm.jobs`` applies them to the tables of a folder. Nothing outside this package
imports it.
"""
