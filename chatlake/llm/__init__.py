"""Preparing training text: de-duplication, filtering, classification, mixing and packing.

Every operator takes a DataFrame and returns one; ``queries`` applies them
to a folder of tables. Operators read only the columns they are told to, so
further columns of any name do no harm.
"""
