"""Generic DataFrame operators of a dimensional warehouse.

Each is a plain ``DataFrame -> DataFrame`` function, usable with ``df.transform``.
"""
