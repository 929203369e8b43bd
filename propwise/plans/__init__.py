"""Named jobs over a folder of landed tables.

Every public function here takes ``(spark, tables_dir)``, reads the tables it
needs from that folder and returns a DataFrame; jobs that must persist
stages write them below the session's checkpoint folder.
"""
