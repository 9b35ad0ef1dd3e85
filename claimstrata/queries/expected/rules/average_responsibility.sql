-- The mean of patient_responsibility to the cent.
apply([[sum(round(billed - paid, 2)) * 100, count(billed - paid)]], ${nearest})[1] / 100
    AS average_patient_responsibility
