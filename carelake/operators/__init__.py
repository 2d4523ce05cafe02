"""DataFrame -> DataFrame operators: cleansing, star schema, reports, measures,
row security, operational analytics and estimates."""
