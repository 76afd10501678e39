SELECT * FROM adverts
