"""Hand-written sentences in four languages, with PII spans annotated in braces.

All values are synthetic. The wording differs from the detector's training examples.
"""

SENTENCES = """
My cell is {2025550143}
You can reach the night nurse on {0207 5550199} until six.
Give me a ring at {4155550132}, not at the office.
D.O.B. {12/03/1984}
His birthdate was recorded as {March 4, 1979} by the clerk.
my password is {Tr0ub4dor3xq}
The wifi passphrase has been changed to {blueHeron77}.
Her SSN, she said, is {219099999}.
National insurance no {QQ123456C} is on the payslip.
Meine Handynummer lautet {01715550123}.
Sie erreichen uns unter {030 55501234} oder per Post.
Anna Beispiel, geb. {04.07.1991}, wohnt in Ulm.
Sein Geburtstag ist der {3. Oktober 1968}.
Das WLAN-Passwort ist {Sommer2019!} und gilt im Haus.
Die Ausweisnummer lautet {T22000129}.
Vous pouvez me joindre au {0655501234} le soir.
Mon portable est le {06 55 50 12 34}.
Claire Exemple, née le {12/03/1984} à Nantes.
Il est né à Lille le {21 janvier 1990}.
Mon mot de passe est {soleil1987x}.
Son passeport porte le numéro {12AB34567}.
Llámame al {655501234} esta tarde.
Mi celular es {5555501234}.
Ella nació el {5 de mayo de 1982} en Vigo.
Mi cumpleaños es el {23/11/1995}.
contraseña: {verano2024x}
La clave del correo es {gato_4455}.
Su DNI es {12345678Z}.
The parcel with tracking code 4155550132 has left the depot.
The city had 2025550 inhabitants in the last count.
The treaty was signed on 12/03/1984 in Geneva.
It was founded on March 4, 1979 by two brothers.
We tested the RTX4090ti against older cards.
Open report2021final in the shared folder.
Revenue rose to 219099999 dollars.
Ihre Bestellnummer lautet 01715550123.
Die Sitzung fand am 04.07.1991 statt.
Der Motor OM654DE20 gilt als sparsam.
Votre commande numéro 0655501234 est prête.
La loi du 21 janvier 1990 reste en vigueur.
Le vol AF1234bis est complet.
El pedido número 655501234 llega mañana.
La feria abrió el 5 de mayo de 1982.
El documento informe2024x está listo.
""".strip().splitlines()
