-- The worklist items of 2024-01-15.
SELECT data, lista_cnpjs FROM worklist WHERE data = '2024-01-15'
