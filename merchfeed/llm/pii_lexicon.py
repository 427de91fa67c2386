"""Word lists and alphabets for PII detection and surrogate generation."""

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amanda Ana Anna Barbara Camille Carmen Catherine Chloé Claire Claudia Elena"
        " Elizabeth Emily Emma Fatima Giulia Hannah Ingrid Isabel Jane Jennifer Jessica Julia Karen"
        " Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nathalie Olivia Patricia"
        " Priya Sabine Sarah Sophie Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Alejandro Andreas Andrew Anthony Antonio Bob Carlos Charles Christopher Daniel David"
        " Diego François Giovanni Hans Jacques James Javier John José Joseph Juan Jürgen Kevin"
        " Klaus Luis Marco Matthew Michael Miguel Mohammed Nicolas Pablo Paul Peter Pierre Rahul"
        " Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    ("Cyrillic", "female"): (
        "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна"
    ).split(),
    ("Cyrillic", "male"): (
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Пётр Сергей"
    ).split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γεώργιος Γιώργος Δημήτρης Ιωάννης Κωνσταντίνος Νίκος".split(),
}

# Honorifics that precede a name.
TITLES = (
    "Mr Mrs Ms Mx Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra г-н г-жа"
).split()

# Name suffixes that indicate gender and are therefore preserved in surrogates.
GENDERED_ENDINGS = (
    "ov ova ev eva ová ski ska son dóttir a o e"
    " ов ова ев ева ин ина ский ская вич вна а"
    " ος ου ης η ας α"
).split()

# (pattern, alphabet) pairs used to replace a letter or digit with one of the same character class.
# The first matching class is used. Vowels map to vowels to keep words pronounceable.
DIGITS = (("[0-9]", "0123456789"),)
HEXADECIMAL = (*DIGITS, ("[a-f]", "abcdef"), ("[A-F]", "ABCDEF"))
ALPHANUMERIC = (
    *DIGITS,
    ("[a-z]", "abcdefghijklmnopqrstuvwxyz"),
    ("[A-Z]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
)
SCRIPTS = (
    *DIGITS,
    ("[aeiouyà-æè-ïò-öø-ýÿ]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghklmnprstvz"),
    ("[аеёиоуыэюяії]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстф"),
    ("[αεηιουωάέήίόύώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδζκλμνπρτφχ"),
    (r"\p{IsArabic}", "ابتجحدرزسشعفقكلمنهوي"),
    (r"\p{IsHebrew}", "אבגדהוזחטילמנסעקרשת"),
    (r"\p{IsDevanagari}", "कगचजतदनपबमयरलवसह"),
    (r"\p{IsHiragana}", "あいうえおかきくこさしすたちとなにのはひまみもやゆよらり"),
    (r"\p{IsKatakana}", "アイウエオカキクコサシスタチトナニノハヒマミモヤユヨラリ"),
    (r"\p{IsHangul}", "가나다라마민박서수연영우은이정준지진하현"),
    (r"\p{IsHan}", "安白晨春东方光海华江金兰林明宁平青山天文小新雨云"),
    (r"\p{L}", "abcdefghijklmnopqrstuvwxyz"),
)
