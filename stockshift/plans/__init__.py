"""Jobs over one data folder.

Every public job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs
that load tables write them to a fresh :class:`~stockshift.sources.TableStore`
under the session's checkpoint folder and return what they wrote; the
underlying ``load_*`` functions take any store, so a site runs them against
its own warehouse folder.
"""
