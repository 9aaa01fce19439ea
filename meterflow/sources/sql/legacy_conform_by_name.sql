SELECT * FROM ({include:legacy_conformed_rows})
