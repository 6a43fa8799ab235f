SELECT * FROM encoded_history
