SELECT * EXCLUDE (verbatim, reason) FROM ($typed_bronze) WHERE reason IS NULL
