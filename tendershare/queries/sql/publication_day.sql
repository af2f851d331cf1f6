SELECT numerocontrolepncp, datapublicacaopncp, dia FROM records
