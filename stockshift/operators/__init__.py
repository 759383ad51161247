"""DataFrame -> DataFrame building blocks of the migration and its reports."""
