SELECT customer_id, customer_city,
       translate(customer_city, 'áéíóúãõâêîôûçÁÉÍÓÚÃÕÂÊÎÔÛÇ', 'aeiouaoaeioucAEIOUAOAEIOUC') AS city
FROM raw_customers
