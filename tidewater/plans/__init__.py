"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds the incoming fact tables, the lookup tables and the
tables the target already stores, one ``<name>.parquet`` each.  Jobs that
write (stored tables, CSV exports, backups) put their output in a fresh folder
under the session's shared work folder (see ``tidewater.session``) and
return what they wrote, read back.
"""
