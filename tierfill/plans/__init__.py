"""Planning and allocation logic, with one package per business domain.

Modules contain DataFrame transformations, and ``jobs`` modules also write their results. In each
package, ``queries`` binds the logic to a directory of input tables, and ``sql`` provides the
equivalent queries in plain SQL.
"""
