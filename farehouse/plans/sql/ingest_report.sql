SELECT anio, mes, filas, if(filas > 0, 'OK', 'ERROR: file not found') AS estado FROM file_sizes
