"""Runnable jobs: each takes a session and the folder holding the tables.

Every function here reads the fleet tables under ``root`` and returns a
DataFrame.  Jobs that land, publish or stage tables write them when called.
"""
